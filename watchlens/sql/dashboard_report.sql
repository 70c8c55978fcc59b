WITH
-- include: enriched
,
f AS (SELECT * FROM enriched WHERE TRUE)
SELECT 'preview' AS section, least(count(*), 5) AS row_count FROM f
UNION ALL SELECT 'top_videos', least(count(DISTINCT coalesce(video_id, chr(0))), 5) FROM f
UNION ALL SELECT 'top_users', least(count(*), 5) FROM (SELECT DISTINCT user_id FROM f)
UNION ALL SELECT 'watch_cells', count(*) FROM (SELECT DISTINCT video_id, watch_segment FROM f)
UNION ALL SELECT 'skip_cells', count(*) FROM (SELECT DISTINCT video_id, skip_segment FROM f)
UNION ALL SELECT 'replay_cells', count(*) FROM (SELECT DISTINCT video_id, watch_segment FROM f)
UNION ALL SELECT 'daily_trends', count(*) FROM (SELECT DISTINCT watch_date FROM f)
UNION ALL SELECT 'video_summary', count(*) FROM (SELECT DISTINCT video_id FROM f)
