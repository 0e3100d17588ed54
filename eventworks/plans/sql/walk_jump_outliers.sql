WITH offsets AS (
    SELECT message_id, producer_id, step, abs(step - median(step) OVER (PARTITION BY producer_id)) AS distance
    FROM ${steps}
    WHERE measure = 'v4'
    QUALIFY count(*) OVER (PARTITION BY producer_id) >= 20
)
SELECT message_id, producer_id, step, distance / nullif(median(distance) OVER (PARTITION BY producer_id), 0) AS score
FROM offsets
QUALIFY score > 10
