WITH
-- include: enriched
SELECT video_id, avg(watch_time_sec) AS avg_watch, avg(skip_rate_pct) AS avg_skip,
       avg(replay_score) AS replay_freq
FROM enriched
GROUP BY video_id
