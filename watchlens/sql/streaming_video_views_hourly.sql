SELECT video_id, date_trunc('hour', event_ts) AS window_start, count(DISTINCT log_id) AS views
FROM view_log
WHERE event_ts IS NOT NULL
  AND received_ts <= date_trunc('hour', event_ts) + INTERVAL 25 HOUR
GROUP BY 1, 2
