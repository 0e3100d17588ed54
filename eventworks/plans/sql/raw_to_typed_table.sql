SELECT
    message_id,
    CAST(timezone('UTC', coalesce(payload_time, publish_time)) AS DATE) AS day,
    coalesce(payload_time, publish_time) AS event_time,
    CASE WHEN payload_time IS NULL THEN 'broker' ELSE 'payload' END AS time_source,
    user_id, actor, location.zip AS zip, north AS latitude, east AS longitude, v1, v2, v3, v4, v5, v6
FROM (
    SELECT DISTINCT *, CASE
        WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d\.\d{3}|T\d\d:\d\d:\d\dZ)')
        THEN timezone('UTC', try_strptime(ts, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%dT%H:%M:%SZ']))
    END AS payload_time
    FROM raw_events
) LEFT JOIN ${placed_messages} USING (message_id)
