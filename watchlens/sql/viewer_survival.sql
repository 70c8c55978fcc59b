WITH stays AS (
  SELECT min(watch_date) AS first, max(watch_date) AS last
  FROM view_log
  WHERE user_id IS NOT NULL AND watch_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY user_id HAVING min(watch_date) <= DATE '2024-03-03'
),
tenures AS (
  SELECT CAST(least(last, DATE '2024-03-03') - first AS INT) AS tenure_days, last <= DATE '2024-03-03' AS gone FROM stays
),
steps AS (
  SELECT g.tenure_days, (SELECT count(*) FROM tenures t WHERE t.tenure_days >= g.tenure_days) AS at_risk, count(*) AS left_viewers
  FROM tenures g WHERE gone GROUP BY g.tenure_days
)
SELECT *, product(1 - left_viewers / at_risk) OVER (ORDER BY tenure_days) AS survival FROM steps
