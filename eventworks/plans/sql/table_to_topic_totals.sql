SELECT CAST(user_id AS VARCHAR) AS user_id, count(*) AS messages, sum(coalesce(value, 0)) AS v1_total
FROM events
WHERE user_id IS NOT NULL AND isfinite(coalesce(value, 0))
GROUP BY user_id
