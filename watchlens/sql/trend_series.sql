WITH t AS (
  SELECT watch_date, avg(watch_time_sec) AS avg_watch, avg(skip_rate_pct) AS avg_skip,
         avg(watch_time_sec - 2 * skip_rate_pct) AS avg_engagement
  FROM view_log
  GROUP BY watch_date
)
SELECT watch_date, 'avg_watch' AS metric, avg_watch AS value FROM t
UNION ALL SELECT watch_date, 'avg_skip', avg_skip FROM t
UNION ALL SELECT watch_date, 'avg_engagement', avg_engagement FROM t
