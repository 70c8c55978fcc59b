SELECT v.video_id, CAST(t.tenth AS INTEGER) AS tenth, count(*) AS views,
       count(*) FILTER (l.watch_time_sec * 10 >= t.tenth * v.duration_sec) AS reached,
       count(*) FILTER (l.watch_time_sec * 10 >= t.tenth * v.duration_sec) / count(*) AS reached_share
FROM view_log l JOIN videos v ON v.video_id = upper(trim(l.video_id, E' \t\r\n'))
CROSS JOIN range(1, 11) t(tenth)
WHERE l.watch_time_sec IS NOT NULL AND v.duration_sec > 0
GROUP BY v.video_id, t.tenth
