WITH
-- include: clean_steps
SELECT (SELECT count(*) FROM view_log) AS rows_in,
       (SELECT count(*) FROM view_log) - (SELECT count(*) FROM complete) AS incomplete,
       (SELECT count(*) FROM complete) - (SELECT count(*) FROM consistent) AS inconsistent,
       (SELECT count(*) FROM consistent) - (SELECT count(*) FROM cleaned) AS duplicates,
       (SELECT count(*) FROM cleaned) AS rows_out
