WITH v AS (
  SELECT CAST(watch_time_sec - 2 * skip_rate_pct AS DOUBLE) AS x FROM view_log WHERE watch_time_sec - 2 * skip_rate_pct IS NOT NULL
),
s AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
         count(*) AS n
  FROM v
),
c AS (
  SELECT CAST(least(floor((x - lo) * 15 / (hi - lo)), 15 - 1) AS INTEGER) AS bin,
         count(*) AS views
  FROM v, s
  GROUP BY 1
),
r AS (SELECT CAST(range AS INTEGER) AS bin FROM range(15))
SELECT r.bin,
       s.lo + r.bin * ((s.hi - s.lo) / 15) AS bin_lo,
       s.lo + r.bin * ((s.hi - s.lo) / 15) + (s.hi - s.lo) / 15 AS bin_hi,
       CAST(coalesce(c.views, 0) AS BIGINT) AS views
FROM r CROSS JOIN s LEFT JOIN c ON c.bin = r.bin
WHERE s.n > 0
ORDER BY r.bin
