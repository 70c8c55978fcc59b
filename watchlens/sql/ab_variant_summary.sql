WITH
-- include: arms
,
users AS (
  SELECT experiment_id, variant, count(*) AS users FROM arms GROUP BY experiment_id, variant
),
stats AS (
  SELECT experiment_id, variant, count(DISTINCT user_id) AS viewers, count(*) AS views,
         avg(watch_time_sec) AS avg_watch, avg(engagement_score) AS avg_engagement
  FROM counted
  GROUP BY experiment_id, variant
)
SELECT u.experiment_id, u.variant, u.users, coalesce(s.viewers, 0) AS viewers,
       coalesce(s.views, 0) AS views, s.avg_watch, s.avg_engagement
FROM users u LEFT JOIN stats s USING (experiment_id, variant)
