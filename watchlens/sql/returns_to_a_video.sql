WITH
-- include: clean_steps
,
views AS (
  SELECT v.video_id, c.user_id, c.event_ts
  FROM cleaned c JOIN videos v ON v.video_id = upper(trim(c.video_id, E' \t\r\n'))
  WHERE c.event_ts IS NOT NULL
),
gaps AS (
  SELECT *, (epoch_us(event_ts) - epoch_us(max(event_ts) OVER (
    PARTITION BY video_id, user_id ORDER BY event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
  ))) / 1e6 AS gap
  FROM views
)
SELECT video_id, count(*) AS views, count(gap) AS returns,
       count(DISTINCT user_id) FILTER (WHERE gap IS NOT NULL) AS returning_viewers, median(gap) AS median_gap_sec
FROM gaps GROUP BY video_id
