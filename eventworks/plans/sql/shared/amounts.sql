-- Raw events with what they add to a total.
SELECT *, CAST(timezone('UTC', publish_time) AS DATE) AS day, CASE WHEN isfinite(v1) THEN v1 ELSE 0 END AS amount
FROM raw_events
