SELECT watch_date, avg(watch_time_sec) AS avg_watch, avg(skip_rate_pct) AS avg_skip,
       avg(watch_time_sec - 2 * skip_rate_pct) AS avg_engagement
FROM view_log
WHERE watch_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY watch_date
ORDER BY watch_date
