WITH
-- include: enriched
SELECT v.channel_id, count(*) AS views, avg(watch_time_sec) AS avg_watch, avg(skip_rate_pct) AS avg_skip,
       avg(engagement_score) AS avg_engagement, avg(replay_score) AS avg_replay
FROM enriched l LEFT JOIN videos v ON v.video_id = upper(trim(l.video_id, E' \t\r\n'))
GROUP BY v.channel_id
