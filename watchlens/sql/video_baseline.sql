SELECT video_id, avg(watch_time_sec) AS video_avg_watch
FROM view_log
GROUP BY video_id
