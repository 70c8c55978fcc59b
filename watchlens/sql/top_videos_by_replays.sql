WITH
-- include: enriched
SELECT video_id, count(*) FILTER (WHERE replay_score > 1) AS replay_count, count(*) AS views
FROM enriched
GROUP BY video_id
ORDER BY replay_count DESC, video_id ASC NULLS LAST
LIMIT 5
