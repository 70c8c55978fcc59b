trends AS (
  SELECT watch_date, count(*) AS views, avg(watch_time_sec) AS avg_watch,
         avg(skip_rate_pct) AS avg_skip, avg(watch_time_sec - 2 * skip_rate_pct) AS avg_engagement
  FROM view_log
  GROUP BY watch_date
)
