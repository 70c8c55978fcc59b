SELECT * FROM view_log
WHERE user_id IS NOT NULL AND video_id IS NOT NULL AND watch_time_sec IS NOT NULL
  AND skip_rate_pct IS NOT NULL AND watch_date IS NOT NULL
