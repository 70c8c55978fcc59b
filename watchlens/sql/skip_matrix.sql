WITH
-- include: enriched
SELECT skip_segment,
       coalesce(avg(skip_rate_pct) FILTER (WHERE video_id = 'V100001'), 0.0) AS V100001,
       coalesce(avg(skip_rate_pct) FILTER (WHERE video_id = 'V100002'), 0.0) AS V100002,
       coalesce(avg(skip_rate_pct) FILTER (WHERE video_id = 'V100003'), 0.0) AS V100003,
       coalesce(avg(skip_rate_pct) FILTER (WHERE video_id = 'V100004'), 0.0) AS V100004,
       coalesce(avg(skip_rate_pct) FILTER (WHERE video_id = 'V100005'), 0.0) AS V100005,
       coalesce(avg(skip_rate_pct) FILTER (WHERE video_id = 'V100006'), 0.0) AS V100006,
       coalesce(avg(skip_rate_pct) FILTER (WHERE video_id = 'V100007'), 0.0) AS V100007,
       coalesce(avg(skip_rate_pct) FILTER (WHERE video_id = 'V100008'), 0.0) AS V100008,
       coalesce(avg(skip_rate_pct) FILTER (WHERE video_id = 'V100009'), 0.0) AS V100009,
       coalesce(avg(skip_rate_pct) FILTER (WHERE video_id = 'V100010'), 0.0) AS V100010
FROM enriched
WHERE video_id IN ('V100001', 'V100002', 'V100003', 'V100004', 'V100005', 'V100006',
                   'V100007', 'V100008', 'V100009', 'V100010')
  AND skip_segment IS NOT NULL
GROUP BY skip_segment
