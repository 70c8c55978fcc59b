WITH
-- include: enriched
SELECT video_id, watch_segment, avg(replay_score) AS avg_replay
FROM enriched
GROUP BY video_id, watch_segment
