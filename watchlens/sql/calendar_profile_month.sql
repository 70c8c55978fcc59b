WITH
-- include: enriched
SELECT CAST(date_trunc('month', watch_date) AS DATE) AS month_start, count(*) AS views, avg(watch_time_sec) AS avg_watch,
       avg(skip_rate_pct) AS avg_skip, avg(engagement_score) AS avg_engagement,
       avg(replay_score) AS avg_replay
FROM enriched
WHERE watch_date IS NOT NULL
GROUP BY 1
