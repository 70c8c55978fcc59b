WITH
-- include: trends_with_views
SELECT * FROM trends
