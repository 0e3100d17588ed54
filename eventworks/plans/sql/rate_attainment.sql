SELECT producer_id, planned, fired, CASE WHEN planned > 0 THEN within_run END AS in_time,
    in_time / planned AS attainment, peak_qps
FROM (
    SELECT
        producer_id, CASE WHEN qps > 0 AND run_seconds > 0 THEN qps * run_seconds END AS planned,
        count(tick_id) AS fired,
        count(*) FILTER (tick_time >= start_time AND tick_time < start_time + to_seconds(run_seconds)) AS within_run,
        coalesce(max(that_second), 0) AS peak_qps
    FROM producers LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY producer_id, date_trunc('second', tick_time)) AS that_second FROM ticks
    ) USING (producer_id)
    GROUP BY ALL
)
