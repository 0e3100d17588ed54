SELECT * REPLACE (
    coalesce(v1, 0) AS v1, coalesce(v2, 0) AS v2, coalesce(v3, 0) AS v3,
    coalesce(v4, 0) AS v4, coalesce(v5, 0) AS v5, coalesce(v6, 0) AS v6
)
FROM ${payload_objects}
WHERE measures_fit AND (user_type = 'VARCHAR' OR regexp_full_match(user_id, '-?\d+'))
