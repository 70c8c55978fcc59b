WITH watched AS (
  SELECT DISTINCT user_id, event_ts AS start, event_ts + to_seconds(watch_time_sec) AS stop
  FROM view_log
  WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND watch_time_sec > 0 AND watch_time_sec < 86400
),
-- The number only rises when a view starts, or is carried over midnight.
moments AS (
  SELECT start AS moment FROM watched
  UNION
  SELECT date_trunc('day', stop)::TIMESTAMP FROM watched WHERE date_trunc('day', stop) > start AND date_trunc('day', stop) < stop
),
watching AS (
  SELECT moment, count(DISTINCT user_id) AS viewers
  FROM moments JOIN watched ON start <= moment AND moment < stop GROUP BY moment
)
SELECT CAST(moment AS DATE) AS view_day, max(viewers) AS peak_viewers, arg_min(moment, (-viewers, moment)) AS peak_ts
FROM watching GROUP BY view_day
