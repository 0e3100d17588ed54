SELECT user_id, count(*) AS messages, sum(v1) AS v1_total
FROM ${usable_deliveries}
WHERE delivery_id IN (SELECT first(delivery_id ORDER BY delivery_time, delivery_id)
    FROM topic_messages GROUP BY message_id)
GROUP BY user_id
