SELECT *, 1000 * seq + max(due_micros - 1000 * seq) OVER (ORDER BY seq) AS send_micros
FROM (
    SELECT
        message_id, row_number() OVER (ORDER BY publish_time, message_id) - 1 AS seq,
        (epoch_us(publish_time) - min(epoch_us(publish_time)) OVER ()) // 3600 AS due_micros
    FROM (SELECT DISTINCT message_id, publish_time FROM raw_events)
)
