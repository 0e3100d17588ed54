SELECT delivery_id, message_id, CASE
    WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
    WHEN measures_fit IS NULL THEN 'not_object'
    WHEN user_id IS NULL OR NOT (user_type = 'VARCHAR' OR regexp_full_match(user_id, '-?\d+')) THEN 'bad_user'
    WHEN NOT measures_fit THEN 'bad_measure'
END AS reason, payload
FROM topic_messages LEFT JOIN ${payload_objects} USING (payload)
WHERE reason IS NOT NULL
