SELECT
    producer_id, lag(tick_time) OVER (PARTITION BY producer_id ORDER BY tick_time) AS silent_from,
    tick_time AS silent_until, epoch_us(tick_time) - epoch_us(silent_from) AS gap_micros, burst_ticks
FROM (SELECT producer_id, tick_time, count(*) AS burst_ticks FROM ticks GROUP BY ALL)
QUALIFY gap_micros > 5000000
