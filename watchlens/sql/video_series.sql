WITH
-- include: enriched
,
s AS (
  SELECT video_id, avg(watch_time_sec) AS avg_watch, avg(skip_rate_pct) AS avg_skip,
         avg(replay_score) AS replay_freq
  FROM enriched
  GROUP BY video_id
)
SELECT video_id, 'avg_watch' AS metric, avg_watch AS value FROM s
UNION ALL SELECT video_id, 'avg_skip', avg_skip FROM s
UNION ALL SELECT video_id, 'replay_freq', replay_freq FROM s
