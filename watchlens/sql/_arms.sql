norm AS (
  SELECT experiment_id, user_id, assigned_ts, lower(trim(variant)) AS variant
  FROM ab_assignments
),
arms AS (
  SELECT n.experiment_id, n.user_id, min(n.variant) AS variant,
         CAST(min(n.assigned_ts) AS DATE) AS from_date, min(e.end_date) AS end_date
  FROM norm n JOIN experiments e USING (experiment_id)
  GROUP BY n.experiment_id, n.user_id
  HAVING count(DISTINCT n.variant) = 1 AND min(n.variant) IN ('control', 'treatment')
),
counted AS (
  SELECT a.experiment_id, a.variant, a.user_id, v.watch_time_sec,
         v.watch_time_sec - 2 * v.skip_rate_pct AS engagement_score
  FROM arms a JOIN view_log v ON v.user_id = a.user_id
  WHERE v.watch_date BETWEEN a.from_date AND a.end_date
)
