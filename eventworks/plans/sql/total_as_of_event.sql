SELECT message_id, messages.user_id, log.v1_total, log.ts AS total_ts
FROM (SELECT DISTINCT message_id, user_id, publish_time FROM raw_events) AS messages
ASOF LEFT JOIN (
    SELECT * FROM totals_log
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY launch_id DESC, batch_id DESC) = 1
) AS log ON CAST(messages.user_id AS VARCHAR) = log.user_id AND publish_time >= log.ts
