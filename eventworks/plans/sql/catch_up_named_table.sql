SELECT message_id, producer_id, publish_time, ts, user_id, actor,
    location.longitude AS longitude, location.latitude AS latitude, location.zip AS zip, v1, v2, v3, v4, v5, v6
FROM raw_events
UNION ALL
SELECT * EXCLUDE (delivery_id, delivery_time) FROM ${landing_deliveries}
WHERE coalesce(publish_time > (SELECT max(publish_time) FROM raw_events), true)
