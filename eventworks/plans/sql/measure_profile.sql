SELECT
    actor, measure, count(value) AS present, count(*) - count(value) AS missing,
    min(value) AS minimum, max(value) AS maximum, avg(value) AS mean, stddev_samp(value) AS deviation
FROM ${measure_values}
GROUP BY actor, measure
