SELECT
    delivery_id, delivery_time, message_id, producer_id, publish_time,
    ts, TRY_CAST(user_id AS BIGINT) AS user_id, actor,
    longitude, latitude, zip, v1, v2, v3, v4, v5, v6
FROM topic_messages JOIN ${payload_objects} AS objects USING (payload)
WHERE measures_fit AND (
    objects.user_id IS NULL
    OR (regexp_full_match(objects.user_id, '-?\d+') AND TRY_CAST(objects.user_id AS BIGINT) IS NOT NULL)
)
