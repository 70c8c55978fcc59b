SELECT user_id, avg(watch_time_sec - 2 * skip_rate_pct) AS avg_engagement,
       avg(skip_rate_pct) AS avg_skip
FROM view_log
GROUP BY user_id
ORDER BY avg_engagement DESC NULLS LAST, user_id ASC NULLS LAST
LIMIT 5
