SELECT DISTINCT user_id FROM view_log WHERE user_id IS NOT NULL ORDER BY user_id
