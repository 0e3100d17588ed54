SELECT user_id, v1_total, ts, launch_id, batch_id FROM totals_log
UNION ALL
SELECT
    CAST(user_id AS VARCHAR), sum(amount), TIMESTAMPTZ '2025-01-05 12:00:00+00',
    (SELECT coalesce(max(launch_id), 0) + 1 FROM totals_log), 0
FROM ${amounts}
WHERE user_id IS NOT NULL
GROUP BY user_id
