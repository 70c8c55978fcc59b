SELECT watch_time_sec, skip_rate_pct, video_id, count(*) AS views
FROM view_log
WHERE watch_time_sec IS NOT NULL AND skip_rate_pct IS NOT NULL
GROUP BY watch_time_sec, skip_rate_pct, video_id
