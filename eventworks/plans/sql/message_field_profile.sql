SELECT
    name AS field,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(*) AS deliveries,
    min(publish_time) AS first_seen,
    max(publish_time) AS last_seen,
    regexp_full_match(name, 'user_id|actor|ts|v[1-6]|location') AS known
FROM topic_messages JOIN ${payload_members} USING (payload)
GROUP BY ALL
