WITH
-- include: enriched
SELECT video_id, watch_segment, avg(watch_time_sec) AS avg_watch
FROM enriched
GROUP BY video_id, watch_segment
