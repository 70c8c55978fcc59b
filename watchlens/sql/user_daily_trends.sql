WITH
-- include: enriched
SELECT user_id, watch_date, count(*) AS views, avg(watch_time_sec) AS avg_watch,
       avg(skip_rate_pct) AS avg_skip, avg(engagement_score) AS avg_engagement,
       avg(replay_score) AS avg_replay
FROM enriched
GROUP BY user_id, watch_date
