SELECT * FROM view_log
WHERE NOT coalesce(watch_time_sec < 0 OR skip_rate_pct < 0 OR skip_rate_pct > 100
                   OR regexp_full_match(video_id, '[ \t\r\n]*'), false)
