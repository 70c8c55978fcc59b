WITH
-- include: enriched
SELECT video_id, watch_segment, count(*) AS views, avg(replay_score) AS avg_replay
FROM enriched
WHERE user_id = 7
GROUP BY video_id, watch_segment
