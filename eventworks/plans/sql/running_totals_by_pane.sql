SELECT user_id, pane_start, row_number() OVER so_far - 1 AS pane_index, pane_sum, sum(pane_sum) OVER so_far AS v1_total
FROM (
    SELECT user_id, time_bucket(INTERVAL 1 HOUR, publish_time) AS pane_start, sum(amount) AS pane_sum
    FROM ${amounts}
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY user_id ORDER BY pane_start)
