WITH added AS (
    SELECT user_id, v1, CAST(timezone('UTC', delivery_time) AS DATE) AS added_on FROM ${usable_deliveries}
), standings AS (
    SELECT day, user_id, round(sum(v1), 6) AS v1_total
    FROM added JOIN (SELECT DISTINCT added_on AS day FROM added) ON added_on <= day
    GROUP BY day, user_id
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY v1_total DESC, user_id) AS INTEGER) AS place,
    user_id, v1_total
FROM standings
QUALIFY place <= 10
