WITH
-- include: enriched
SELECT video_id, watch_segment, count(*) AS views, avg(watch_time_sec) AS avg_watch,
       avg(skip_rate_pct) AS avg_skip, avg(engagement_score) AS avg_engagement,
       avg(replay_score) AS avg_replay
FROM enriched
WHERE video_id = 'V100007'
GROUP BY video_id, watch_segment
