WITH
-- include: clean_steps
,
means AS (SELECT video_id, avg(watch_time_sec) AS mean FROM cleaned GROUP BY video_id)
SELECT video_id, CAST(floor((watch_time_sec / 60) % 10) AS INTEGER) AS watch_segment, count(*) AS views,
  avg(watch_time_sec) AS avg_watch, avg(CASE WHEN mean > 0 THEN watch_time_sec / mean ELSE 0.0 END) AS avg_replay
FROM cleaned JOIN means USING (video_id)
GROUP BY ALL
