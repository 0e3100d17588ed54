SELECT * FROM topic_messages JOIN ${usable_payloads} USING (payload)
