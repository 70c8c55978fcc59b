WITH
-- include: clean_steps
, views AS (
  SELECT v.channel_id, CAST(date_trunc('week', l.watch_date) AS DATE) AS week_start, v.video_id,
         l.user_id, l.watch_time_sec, l.watch_time_sec - 2 * l.skip_rate_pct AS engagement
  FROM cleaned l JOIN videos v ON v.video_id = upper(trim(l.video_id, E' \t\r\n'))
),
leader AS (
  SELECT channel_id, week_start, video_id AS top_video_id
  FROM views GROUP BY channel_id, week_start, video_id
  QUALIFY row_number() OVER (PARTITION BY channel_id, week_start ORDER BY count(*) DESC, video_id) = 1
),
weeks AS (
  SELECT channel_id, week_start, count(*) AS views, count(DISTINCT user_id) AS viewers,
         CAST(sum(watch_time_sec) AS BIGINT) AS watch_time_sec, avg(engagement) AS avg_engagement
  FROM views GROUP BY channel_id, week_start
)
SELECT w.*, t.top_video_id, w.views - coalesce(b.views, 0) AS views_change
FROM weeks w
JOIN leader t USING (channel_id, week_start)
LEFT JOIN weeks b ON b.channel_id = w.channel_id AND b.week_start = w.week_start - 7
