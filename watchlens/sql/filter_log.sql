WITH
-- include: enriched
SELECT * FROM enriched
WHERE video_id IN ('V100007', 'V100002', 'V100003')
  AND watch_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-14'
  AND watch_segment BETWEEN 0 AND 4
  AND skip_segment BETWEEN 0 AND 4
