WITH
-- include: clean_steps
,
views AS (
  SELECT c.log_id, c.user_id, c.event_ts, v.video_id
  FROM cleaned c JOIN videos v ON v.video_id = upper(trim(c.video_id, E' \t\r\n'))
  WHERE c.event_ts IS NOT NULL
),
marked AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER viewer > INTERVAL 30 MINUTE, true) AS first, lag(video_id) OVER viewer AS before
  FROM views WINDOW viewer AS (PARTITION BY user_id ORDER BY event_ts, log_id)
),
numbered AS (
  SELECT *, count(*) FILTER (first) OVER (PARTITION BY user_id ORDER BY event_ts, log_id) AS session FROM marked
),
sessions AS (
  SELECT user_id, session, list(video_id ORDER BY event_ts, log_id) AS watched
  FROM numbered WHERE first OR video_id <> before GROUP BY user_id, session HAVING count(*) > 1
),
parts AS (
  SELECT DISTINCT user_id, session, watched[a.i:b.i] AS path
  FROM sessions, range(1, len(watched)) a(i), range(a.i + 1, len(watched) + 1) b(i)
)
SELECT path, count(*) AS sessions, count(*) / (SELECT count(*) FROM sessions) AS share
FROM parts GROUP BY path HAVING count(*) >= 2 AND share >= 0.0001
