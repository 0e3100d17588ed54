-- The last occurrence of each top-level member, for every distinct text that is a JSON object.
SELECT payload, member.key AS name, member.type AS type, member.value ->> '$' AS text
FROM (
    SELECT payload
    FROM (SELECT payload FROM topic_messages UNION SELECT line_text FROM file_lines)
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), json_each(payload) AS member
QUALIFY row_number() OVER (PARTITION BY payload, member.key ORDER BY member.id DESC) = 1
