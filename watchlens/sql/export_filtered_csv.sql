WITH
-- include: enriched
SELECT * FROM enriched WHERE user_id = 7
