WITH choices AS (SELECT unnest([10, 60, 600, 3600, 86400, 604800]) AS memory_seconds),
arrivals AS (
    SELECT memory_seconds, memory_seconds * 1000000::BIGINT AS memory, epoch_us(delivery_time) AS micros,
        micros - lag(micros) OVER in_order AS since_last, lead(micros) OVER in_order - micros AS until_next
    FROM topic_messages, choices
    WINDOW in_order AS (PARTITION BY memory_seconds, message_id ORDER BY delivery_time, delivery_id)
),
changes AS (
    SELECT memory_seconds, micros, 1 AS change FROM arrivals WHERE coalesce(since_last > memory, true)
    UNION ALL
    SELECT memory_seconds, micros + memory + 1, -1 FROM arrivals WHERE coalesce(until_next > memory, true)
),
levels AS (SELECT memory_seconds, sum(change) OVER (PARTITION BY memory_seconds ORDER BY micros) AS ids FROM changes)
SELECT memory_seconds, count(since_last) AS redeliveries, count(*) FILTER (since_last > memory) AS missed,
    (SELECT coalesce(max(ids), 0) FROM levels WHERE memory_seconds = choices.memory_seconds)::BIGINT AS peak_ids
FROM choices LEFT JOIN arrivals USING (memory_seconds) GROUP BY memory_seconds
