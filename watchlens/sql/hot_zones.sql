WITH
-- include: enriched
,
cells AS (
  SELECT video_id, watch_segment, count(*) AS views, avg(skip_rate_pct) AS avg_skip,
         avg(replay_score) AS avg_replay
  FROM enriched
  WHERE watch_segment IS NOT NULL
  GROUP BY video_id, watch_segment
),
ranked AS (
  SELECT *, CAST(row_number() OVER (
    PARTITION BY video_id ORDER BY views DESC NULLS LAST, watch_segment) AS INTEGER) AS zone_rank
  FROM cells
)
SELECT * FROM ranked WHERE zone_rank <= 3
