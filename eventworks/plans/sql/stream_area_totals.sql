SELECT
    time_bucket(INTERVAL 1 HOUR, publish_time) AS hour_start, areas.zip, areas.latitude, areas.longitude,
    count(*) AS events, sum(amount) AS v1_total
FROM ${amounts} LEFT JOIN postal_areas AS areas ON location.zip = areas.zip
GROUP BY ALL
