chosen AS (
  SELECT 7 AS user_id
  UNION ALL
  SELECT user_id FROM (
    SELECT DISTINCT user_id FROM view_log WHERE user_id IS NOT NULL AND user_id <> 7
    ORDER BY user_id LIMIT 2)
),
profile AS (
  SELECT e.user_id, CAST(count(*) AS DOUBLE) AS views, avg(watch_time_sec) AS avg_watch,
         avg(skip_rate_pct) AS avg_skip, avg(engagement_score) AS avg_engagement,
         avg(replay_score) AS avg_replay
  FROM enriched e JOIN chosen c ON e.user_id = c.user_id
  GROUP BY e.user_id
)
