complete AS (
  SELECT * FROM view_log
  WHERE user_id IS NOT NULL AND video_id IS NOT NULL AND watch_time_sec IS NOT NULL
    AND skip_rate_pct IS NOT NULL AND watch_date IS NOT NULL
),
consistent AS (
  SELECT * FROM complete
  WHERE NOT coalesce(watch_time_sec < 0 OR skip_rate_pct < 0 OR skip_rate_pct > 100
                     OR regexp_full_match(video_id, '[ \t\r\n]*'), false)
),
cleaned AS (
  SELECT DISTINCT log_id, user_id, video_id, watch_time_sec, skip_rate_pct, watch_date,
         event_ts, received_ts
  FROM (
    SELECT *, min(log_id) OVER (
      PARTITION BY user_id, video_id, watch_time_sec, skip_rate_pct, watch_date) AS kept
    FROM consistent
  )
  WHERE log_id = kept
)
