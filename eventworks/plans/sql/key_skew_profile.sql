WITH ranked AS (
    SELECT *, row_number() OVER busiest_first AS place, sum(messages) OVER busiest_first AS so_far,
        CAST(sum(messages) OVER (PARTITION BY actor) AS BIGINT) AS events, count(*) OVER (PARTITION BY actor) AS users
    FROM (SELECT actor, user_id, count(DISTINCT message_id) AS messages
        FROM raw_events WHERE user_id IS NOT NULL GROUP BY ALL)
    WINDOW busiest_first AS (PARTITION BY actor ORDER BY messages DESC, user_id)
)
SELECT
    actor, events, users, arg_min(user_id, place) AS top_user, max(messages) / events AS top_share,
    min(place) FILTER (2 * so_far >= events) AS users_for_half,
    sum(messages * (users + 1 - 2 * place)) / users / events AS gini
FROM ranked
GROUP BY actor, events, users
