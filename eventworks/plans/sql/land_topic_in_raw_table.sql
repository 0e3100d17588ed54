SELECT * EXCLUDE (delivery_time, message_id, producer_id, publish_time) FROM ${landing_deliveries}
