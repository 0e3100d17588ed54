SELECT actor, day, CAST(row_number() OVER best_first AS INTEGER) AS place, user_id, events, v1_total
FROM (
    SELECT actor, day, user_id, count(*) AS events, round(sum(amount), 6) AS v1_total
    FROM (SELECT DISTINCT * FROM ${amounts})
    WHERE actor IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY actor, day ORDER BY v1_total DESC, user_id)
QUALIFY place <= 10
