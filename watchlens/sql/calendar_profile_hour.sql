WITH
-- include: enriched
SELECT CAST(hour(event_ts) AS INTEGER) AS hour, count(*) AS views, avg(watch_time_sec) AS avg_watch,
       avg(skip_rate_pct) AS avg_skip, avg(engagement_score) AS avg_engagement,
       avg(replay_score) AS avg_replay
FROM enriched
WHERE event_ts IS NOT NULL
GROUP BY 1
