SELECT producer_id, measure, count(*) AS steps, avg(step) AS drift, stddev_samp(step) AS deviation
FROM ${steps}
WHERE measure IN ('v2', 'v3', 'v6')
GROUP BY producer_id, measure
HAVING count(*) >= 2
