WITH t AS (
  SELECT watch_date, avg(watch_time_sec - 2 * skip_rate_pct) AS value
  FROM view_log
  WHERE watch_date IS NOT NULL
  GROUP BY watch_date
),
n AS (
  SELECT watch_date, value,
         lag(value) OVER (ORDER BY watch_date) AS prev,
         lead(value) OVER (ORDER BY watch_date) AS next
  FROM t
)
SELECT watch_date, value,
       CASE WHEN value > prev AND value > next THEN 'peak' ELSE 'dip' END AS kind
FROM n
WHERE (value > prev AND value > next) OR (value < prev AND value < next)
