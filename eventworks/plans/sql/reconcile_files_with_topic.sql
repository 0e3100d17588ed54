SELECT
    file_path, count(*) AS lines, count(*) FILTER (messages IS NULL) AS missing,
    count(*) FILTER (messages = 1) AS sent_once,
    count(*) FILTER (messages > 1) AS sent_more, max(published) AS last_publish
FROM file_lines LEFT JOIN (
    SELECT payload, count(DISTINCT message_id) AS messages, max(publish_time) AS published
    FROM topic_messages GROUP BY payload
) ON line_text = payload
GROUP BY file_path
