WITH audience AS (
  SELECT l.watch_date, v.video_id, count(DISTINCT l.user_id) AS viewers
  FROM view_log l JOIN (SELECT DISTINCT video_id FROM videos) v ON v.video_id = upper(trim(l.video_id, E' \t\r\n'))
  WHERE l.user_id IS NOT NULL AND l.watch_date IS NOT NULL
  GROUP BY ALL
),
scored AS (
  SELECT a.watch_date, a.video_id, a.viewers, coalesce(sum(b.viewers), 0) AS week
  FROM audience a LEFT JOIN audience b
    ON a.video_id = b.video_id AND b.watch_date BETWEEN a.watch_date - 7 AND a.watch_date - 1
  GROUP BY ALL
)
SELECT watch_date, CAST(row_number() OVER (PARTITION BY watch_date ORDER BY 7 * viewers - week DESC, video_id) AS INT) AS trend_rank,
  video_id, viewers, week / 7 AS usual_viewers
FROM scored
WHERE 7 * viewers > week AND watch_date BETWEEN DATE '2024-01-08' AND DATE '2024-03-31'
QUALIFY trend_rank <= 10
