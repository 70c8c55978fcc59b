WITH b AS (
  SELECT video_id, avg(watch_time_sec) AS baseline_avg_watch
  FROM view_log
  WHERE received_ts < TIMESTAMP '2024-02-01 00:00:00'
  GROUP BY video_id
),
r AS (SELECT DISTINCT log_id, video_id, watch_time_sec FROM view_log)
SELECT r.log_id, r.video_id, r.watch_time_sec, b.baseline_avg_watch,
       CASE WHEN b.baseline_avg_watch > 0 THEN r.watch_time_sec / b.baseline_avg_watch ELSE 0.0 END
         AS replay_score
FROM r LEFT JOIN b ON r.video_id = b.video_id
