SELECT * FROM totals_log QUALIFY row_number() OVER (PARTITION BY user_id, launch_id ORDER BY batch_id DESC) = 1
