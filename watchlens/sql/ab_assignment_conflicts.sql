SELECT experiment_id, user_id, count(*) AS assignments, min(assigned_ts) AS first_assigned_ts,
       max(assigned_ts) AS last_assigned_ts
FROM ab_assignments
GROUP BY experiment_id, user_id
HAVING count(DISTINCT lower(trim(variant))) > 1
