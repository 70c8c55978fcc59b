SELECT DISTINCT log_id, user_id, video_id, watch_time_sec, skip_rate_pct, watch_date,
       event_ts, received_ts
FROM (
  SELECT *, min(log_id) OVER (
    PARTITION BY user_id, video_id, watch_time_sec, skip_rate_pct, watch_date) AS kept
  FROM view_log
)
WHERE log_id = kept
