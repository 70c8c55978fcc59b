SELECT DISTINCT log_id, user_id, video_id, watch_time_sec, skip_rate_pct, watch_date, event_ts,
       received_ts
FROM view_log
