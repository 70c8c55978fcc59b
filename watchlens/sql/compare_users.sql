WITH
-- include: enriched
,
-- include: profiles
SELECT user_id, 'views' AS metric, views AS value FROM profile
UNION ALL SELECT user_id, 'avg_watch', avg_watch FROM profile
UNION ALL SELECT user_id, 'avg_skip', avg_skip FROM profile
UNION ALL SELECT user_id, 'avg_engagement', avg_engagement FROM profile
UNION ALL SELECT user_id, 'avg_replay', avg_replay FROM profile
