SELECT v.video_id, v.duration_sec, count(*) AS views, avg(l.watch_time_sec) AS avg_watch,
       CASE WHEN v.duration_sec > 0 THEN avg(l.watch_time_sec / v.duration_sec) END AS avg_completion
FROM view_log l JOIN videos v ON v.video_id = upper(trim(l.video_id, E' \t\r\n'))
GROUP BY v.video_id, v.duration_sec
