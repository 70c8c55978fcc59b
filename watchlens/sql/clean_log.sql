WITH
-- include: clean_steps
SELECT * FROM cleaned
