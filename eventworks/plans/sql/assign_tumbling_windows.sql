SELECT
    tick_id, producer_id,
    tick_time - to_microseconds((epoch_us(tick_time) % micros + micros) % micros) AS window_start,
    window_start + to_microseconds(micros) AS window_end
FROM ticks LEFT JOIN ${window_lengths} USING (producer_id)
