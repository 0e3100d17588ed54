WITH numbered AS (
    SELECT producer_id, step, row_number() OVER (PARTITION BY producer_id ORDER BY publish_time, message_id) AS place
    FROM ${steps}
    WHERE measure = 'v2'
)
SELECT later.producer_id, lag, count(*) AS pairs, nullif(corr(later.step, earlier.step), 'NaN') AS correlation
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS lag FROM numbered) AS later
JOIN numbered AS earlier ON later.producer_id = earlier.producer_id AND later.place - lag = earlier.place
GROUP BY later.producer_id, lag
HAVING pairs >= 20
