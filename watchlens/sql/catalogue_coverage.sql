SELECT v.video_id, v.channel_id, CAST(DATE '2024-02-03' - v.published_date AS INTEGER) AS age_days
FROM videos v
WHERE v.published_date <= DATE '2024-02-03'
  AND NOT EXISTS (
    SELECT 1 FROM view_log l
    WHERE l.watch_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-03'
      AND v.video_id = upper(trim(l.video_id, E' \t\r\n')))
