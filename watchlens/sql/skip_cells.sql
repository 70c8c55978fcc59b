WITH
-- include: enriched
SELECT video_id, skip_segment, avg(skip_rate_pct) AS avg_skip
FROM enriched
GROUP BY video_id, skip_segment
