WITH
-- include: enriched
SELECT watch_segment, skip_segment, count(*) AS views, avg(watch_time_sec) AS avg_watch,
       avg(skip_rate_pct) AS avg_skip, avg(engagement_score) AS avg_engagement,
       avg(replay_score) AS avg_replay
FROM enriched
WHERE video_id = 'V100007' AND watch_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY watch_segment, skip_segment
