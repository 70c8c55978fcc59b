WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', watch_date) AS DATE) AS week
  FROM view_log
  WHERE user_id IS NOT NULL AND watch_date IS NOT NULL
),
cohort AS (
  SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id
),
sizes AS (
  SELECT cohort_week, count(*) AS cohort_users FROM cohort GROUP BY cohort_week
)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       s.cohort_users, count(*) AS active_users
FROM active a
JOIN cohort c USING (user_id)
JOIN sizes s USING (cohort_week)
GROUP BY c.cohort_week, week_offset, s.cohort_users
