WITH sides AS (
    SELECT actor, v1, v5, true AS is_old FROM raw_events WHERE actor IS NOT NULL
    UNION ALL
    SELECT actor, v1, v5, false FROM topic_messages JOIN ${payload_objects} USING (payload) WHERE actor_type = 'VARCHAR'
), seen AS (
    SELECT
        actor, measure,
        count(*) FILTER (is_old) OVER so_far AS old_seen, count(*) FILTER (NOT is_old) OVER so_far AS new_seen,
        count(*) FILTER (is_old) OVER whole AS old_count, count(*) FILTER (NOT is_old) OVER whole AS new_count
    FROM sides UNPIVOT (value FOR measure IN (v1, v5))
    WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY actor, measure), so_far AS (PARTITION BY actor, measure ORDER BY value)
)
SELECT actor, measure, old_count, new_count, max(abs(old_seen / old_count - new_seen / new_count)) AS distance
FROM seen
WHERE old_count > 0 AND new_count > 0
GROUP BY ALL
