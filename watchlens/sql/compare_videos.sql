WITH
-- include: enriched
,
m AS (
  SELECT video_id, CAST(count(*) AS DOUBLE) AS views, avg(watch_time_sec) AS avg_watch,
         avg(skip_rate_pct) AS avg_skip, avg(engagement_score) AS avg_engagement,
         avg(replay_score) AS avg_replay
  FROM enriched
  WHERE video_id IN ('V100007', 'V100001', 'V100002')
  GROUP BY video_id
),
names AS (
  SELECT * FROM (VALUES ('views', 1), ('avg_watch', 2), ('avg_skip', 3),
                        ('avg_engagement', 4), ('avg_replay', 5)) t(metric, ord)
),
long AS (
  SELECT video_id, 'views' AS metric, views AS value FROM m
  UNION ALL SELECT video_id, 'avg_watch', avg_watch FROM m
  UNION ALL SELECT video_id, 'avg_skip', avg_skip FROM m
  UNION ALL SELECT video_id, 'avg_engagement', avg_engagement FROM m
  UNION ALL SELECT video_id, 'avg_replay', avg_replay FROM m
)
SELECT n.metric,
       max(value) FILTER (WHERE video_id = 'V100007') AS V100007,
       max(value) FILTER (WHERE video_id = 'V100001') AS V100001,
       max(value) FILTER (WHERE video_id = 'V100002') AS V100002
FROM names n LEFT JOIN long l ON l.metric = n.metric
GROUP BY n.metric, n.ord
ORDER BY n.ord
