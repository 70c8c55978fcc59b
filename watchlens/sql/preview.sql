WITH
-- include: enriched
SELECT * FROM enriched ORDER BY log_id LIMIT 5
