SELECT video_id, avg(watch_time_sec) AS avg_watch, min(watch_time_sec) AS min_watch,
       max(watch_time_sec) AS max_watch
FROM view_log
GROUP BY video_id
ORDER BY avg_watch DESC NULLS LAST, video_id ASC NULLS LAST
LIMIT 5
