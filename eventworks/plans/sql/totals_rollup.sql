SELECT
    CAST(3 - grouping(day) - grouping(actor) - grouping(zip) AS INTEGER) AS level, day, actor, zip,
    count(*) AS events, count(DISTINCT user_id) AS users, sum(amount) AS v1_total
FROM (SELECT DISTINCT *, location.zip AS zip FROM ${amounts})
GROUP BY ROLLUP (day, actor, zip)
HAVING events > 0
