SELECT producer_id, seq, start_time + to_microseconds(seq * 1000000 // qps) AS tick_time
FROM (SELECT *, unnest(range(qps * run_seconds)) AS seq FROM producers WHERE qps > 0 AND run_seconds > 0)
