WITH lags AS (
    SELECT message_id,
        max(epoch_us(publish_time)) OVER (ORDER BY delivery_time, delivery_id) - epoch_us(publish_time) AS micros
    FROM topic_messages
), least_lags AS (
    SELECT min(micros) AS micros FROM lags GROUP BY message_id
)
SELECT
    allowed_seconds,
    (SELECT count(*) FROM lags WHERE micros > allowed_seconds * 1e6) AS late_deliveries,
    (SELECT avg(CAST(micros > allowed_seconds * 1e6 AS INTEGER)) FROM lags) AS late_share,
    (SELECT count(*) FROM least_lags WHERE micros > allowed_seconds * 1e6) AS lost_messages
FROM unnest([0, 5, 60, 300, 3600, 86400]) AS choices(allowed_seconds)
