-- The event fields of every distinct text that is a JSON object.
WITH members AS (
    SELECT *, CASE
        WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(text AS DOUBLE))
        THEN TRY_CAST(text AS DOUBLE)
    END AS number
    FROM ${payload_members}
), locations AS (
    SELECT
        payload,
        arg_max_null(part.value ->> '$', part.id) FILTER (part.key = 'latitude') AS latitude,
        arg_max_null(part.value ->> '$', part.id) FILTER (part.key = 'longitude') AS longitude,
        arg_max_null(part.value ->> '$', part.id) FILTER (part.key = 'zip') AS zip
    FROM (SELECT payload, text FROM members WHERE name = 'location' AND type = 'OBJECT'), json_each(text) AS part
    GROUP BY payload
)
SELECT
    payload, latitude, longitude, zip,
    max(text) FILTER (name = 'user_id') AS user_id,
    max(type) FILTER (name = 'user_id') AS user_type,
    max(text) FILTER (name = 'actor') AS actor,
    max(type) FILTER (name = 'actor') AS actor_type,
    max(text) FILTER (name = 'ts') AS ts,
    max(number) FILTER (name = 'v1') AS v1,
    max(number) FILTER (name = 'v2') AS v2,
    max(number) FILTER (name = 'v3') AS v3,
    max(number) FILTER (name = 'v4') AS v4,
    max(number) FILTER (name = 'v5') AS v5,
    max(number) FILTER (name = 'v6') AS v6,
    count(*) FILTER (regexp_full_match(name, 'v[1-6]') AND type <> 'NULL' AND number IS NULL) = 0 AS measures_fit
FROM (SELECT payload FROM topic_messages UNION SELECT line_text FROM file_lines)
LEFT JOIN members USING (payload)
LEFT JOIN locations USING (payload)
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
GROUP BY ALL
