WITH
-- include: enriched
SELECT * FROM enriched
