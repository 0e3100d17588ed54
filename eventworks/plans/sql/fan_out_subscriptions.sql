WITH taken AS (
    SELECT user_id, v1, unnest([
        'totals_earliest',
        CASE WHEN publish_time >= TIMESTAMPTZ '2025-01-01 00:00:00Z' THEN 'totals_since' END,
        CASE WHEN delivery_time >= TIMESTAMPTZ '2025-01-02 00:00:00Z' THEN 'totals_latest' END
    ]) AS table_name
    FROM ${usable_deliveries}
)
SELECT table_name, user_id, sum(v1) AS v1_total FROM taken WHERE table_name IS NOT NULL GROUP BY ALL
