WITH landed AS (
    SELECT * EXCLUDE (delivery_id, delivery_time)
    FROM ${landing_deliveries}
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY delivery_time DESC, delivery_id DESC) = 1
)
SELECT
    message_id,
    CASE WHEN message_id IN (SELECT message_id FROM raw_events) THEN 'updated' ELSE 'inserted' END AS action,
    * EXCLUDE (message_id)
FROM landed
UNION ALL
SELECT DISTINCT
    message_id, 'kept', producer_id, publish_time, ts, user_id, actor,
    location.longitude, location.latitude, location.zip,
    v1, v2, v3, v4, v5, v6
FROM raw_events ANTI JOIN landed USING (message_id)
