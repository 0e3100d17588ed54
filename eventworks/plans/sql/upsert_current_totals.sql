SELECT launch_id, user_id, v1_total, ts, batch_id FROM ${final_log_rows}
