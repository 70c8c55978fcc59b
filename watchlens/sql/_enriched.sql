baseline AS (
  SELECT video_id, avg(watch_time_sec) AS video_avg_watch
  FROM view_log
  GROUP BY video_id
),
enriched AS (
  SELECT l.log_id, l.user_id, l.video_id, l.watch_time_sec, l.skip_rate_pct, l.watch_date,
         l.event_ts, l.received_ts,
         CAST(floor((l.watch_time_sec / 60) % 10) AS INTEGER) AS watch_segment,
         CAST(floor(l.skip_rate_pct / 10) AS INTEGER) AS skip_segment,
         l.watch_time_sec - 2 * l.skip_rate_pct AS engagement_score,
         b.video_avg_watch,
         CASE WHEN b.video_avg_watch > 0 THEN l.watch_time_sec / b.video_avg_watch ELSE 0.0 END
           AS replay_score
  FROM view_log l
  LEFT JOIN baseline b ON l.video_id IS NOT DISTINCT FROM b.video_id
)
