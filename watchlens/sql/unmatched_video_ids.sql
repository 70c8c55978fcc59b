SELECT l.video_id, count(*) AS views,
       upper(trim(l.video_id, E' \t\r\n')) IN (SELECT video_id FROM videos) AS tidy_match
FROM view_log l
WHERE l.video_id IS NOT NULL
  AND l.video_id NOT IN (SELECT video_id FROM videos)
GROUP BY l.video_id
