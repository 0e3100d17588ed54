WITH messages AS (
    SELECT
        time_bucket(INTERVAL 5 MINUTE, min(publish_time)) AS published_in,
        time_bucket(INTERVAL 5 MINUTE, greatest(min(publish_time), min(delivery_time))) AS consumed_in
    FROM topic_messages
    GROUP BY message_id
), windows AS (
    SELECT unnest(generate_series(min(published_in), max(consumed_in), INTERVAL 5 MINUTE)) AS window_start FROM messages
)
SELECT *, CAST(sum(published - consumed) OVER (ORDER BY window_start) AS BIGINT) AS backlog
FROM (
    SELECT
        window_start,
        (SELECT count(*) FROM messages WHERE published_in = window_start) AS published,
        (SELECT count(*) FROM messages WHERE consumed_in = window_start) AS consumed
    FROM windows
)
