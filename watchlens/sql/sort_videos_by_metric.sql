WITH
-- include: enriched
,
s AS (
  SELECT video_id, avg(watch_time_sec) AS avg_watch, avg(skip_rate_pct) AS avg_skip,
         avg(replay_score) AS replay_freq
  FROM enriched
  GROUP BY video_id
)
SELECT row_number() OVER (ORDER BY avg_skip DESC NULLS LAST, video_id ASC NULLS LAST) AS position,
       video_id, avg_watch, avg_skip, replay_freq
FROM s
