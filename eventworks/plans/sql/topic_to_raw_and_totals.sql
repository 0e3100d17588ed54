SELECT user_id, count(*) AS raw_rows, sum(coalesce(v1, 0)) AS raw_total, sum(coalesce(v1, 0)) AS v1_total
FROM ${landing_deliveries}
WHERE user_id IS NOT NULL
GROUP BY user_id
