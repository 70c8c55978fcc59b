WITH records AS (
  SELECT DISTINCT log_id, user_id, event_ts, watch_time_sec
  FROM view_log WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
),
marked AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER viewer > INTERVAL 30 MINUTE, true) AS first
  FROM records WINDOW viewer AS (PARTITION BY user_id ORDER BY event_ts, log_id)
),
numbered AS (
  SELECT *, count(*) FILTER (first) OVER (PARTITION BY user_id ORDER BY event_ts, log_id) AS session
  FROM marked
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS views,
       CAST(sum(watch_time_sec) AS BIGINT) AS watch_time_sec
FROM numbered GROUP BY user_id, session
