WITH v AS (
  SELECT CAST(skip_rate_pct AS DOUBLE) AS x FROM view_log WHERE skip_rate_pct IS NOT NULL
),
s AS (
  SELECT min(x) AS lo, max(x) AS hi, count(*) AS n,
         stddev_samp(x) * pow(count(*), -0.2) AS h
  FROM v
),
g AS (
  SELECT CAST(range AS INTEGER) AS point, s.lo + range * (s.hi - s.lo) / 199 AS gx
  FROM range(200), s
  WHERE s.n >= 2 AND s.hi > s.lo
)
SELECT g.point, g.gx AS x,
       ((s.hi - s.lo) / 10) * sum(exp(-pow((g.gx - v.x) / s.h, 2) / 2)) / (s.h * sqrt(2 * pi()))
         AS height
FROM g CROSS JOIN s CROSS JOIN v
GROUP BY g.point, g.gx, s.lo, s.hi, s.h
ORDER BY g.point
