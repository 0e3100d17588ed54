SELECT
    time_bucket(INTERVAL 10 MINUTE, publish_time) - to_minutes(10 * back) AS window_start, actor,
    count(*) AS events, sum(amount) AS v1_total
FROM (SELECT *, unnest(range(6)) AS back FROM ${amounts})
GROUP BY ALL
