SELECT
    tick_id,
    strftime(timezone('UTC', tick_time), '%Y-%m-%d %H:%M:%S.%g') AS ts,
    round(sin(2 * pi() * (tick_id % 360) / 360), 6) AS v1,
    round(2.5 * sin(2 * pi() * (tick_id % 149) / 149), 6) AS wave
FROM ticks
