SELECT delivery_id, ts, user_id, actor, v1, v2, v3, v4, v5, v6, zip, latitude, longitude FROM ${usable_deliveries}
