-- One row per distinct message and measure; a value that is not finite is null.
SELECT message_id, producer_id, publish_time, actor, measure, CASE WHEN isfinite(value) THEN value END AS value
FROM (SELECT DISTINCT * FROM raw_events) UNPIVOT INCLUDE NULLS (value FOR measure IN (v1, v2, v3, v4, v5, v6))
