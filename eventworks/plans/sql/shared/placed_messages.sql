-- Distinct messages whose coordinates are usable.
SELECT DISTINCT
    message_id, location.zip AS zip,
    TRY_CAST(location.latitude AS DOUBLE) AS north, TRY_CAST(location.longitude AS DOUBLE) AS east
FROM raw_events
WHERE regexp_full_match(location.latitude, '[+-]?\d+(\.\d+)?') AND abs(north) <= 90
    AND regexp_full_match(location.longitude, '[+-]?\d+(\.\d+)?') AND abs(east) <= 180
