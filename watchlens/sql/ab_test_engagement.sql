WITH
-- include: arms
,
s AS (
  SELECT experiment_id,
         count(*) FILTER (WHERE variant = 'control') AS nc,
         count(*) FILTER (WHERE variant = 'treatment') AS nt,
         avg(engagement_score) FILTER (WHERE variant = 'control') AS mc,
         avg(engagement_score) FILTER (WHERE variant = 'treatment') AS mt,
         var_samp(engagement_score) FILTER (WHERE variant = 'control') AS vc,
         var_samp(engagement_score) FILTER (WHERE variant = 'treatment') AS vt
  FROM counted
  WHERE engagement_score IS NOT NULL
  GROUP BY experiment_id
),
e AS (
  SELECT x.experiment_id, coalesce(nc, 0) AS nc, coalesce(nt, 0) AS nt, mc, mt, vc, vt,
         coalesce(nc, 0) >= 2 AND coalesce(nt, 0) >= 2 AND NOT (vc = 0 AND vt = 0) AS ok
  FROM experiments x LEFT JOIN s USING (experiment_id)
)
SELECT experiment_id, CAST(nc AS BIGINT) AS n_control, CAST(nt AS BIGINT) AS n_treatment,
       mc AS mean_control, mt AS mean_treatment,
       CASE WHEN ok THEN (mt - mc) / sqrt(vt / nt + vc / nc) END AS t_stat,
       CASE WHEN ok THEN pow(vt / nt + vc / nc, 2)
                         / (pow(vt / nt, 2) / (nt - 1) + pow(vc / nc, 2) / (nc - 1)) END AS dof
FROM e
