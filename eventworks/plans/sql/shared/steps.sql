SELECT *, value - lag(value) OVER (PARTITION BY producer_id, measure ORDER BY publish_time, message_id) AS step
FROM ${measure_values}
WHERE producer_id IS NOT NULL AND value IS NOT NULL
QUALIFY step IS NOT NULL
