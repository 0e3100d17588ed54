SELECT *, nullif(TRY_CAST(regexp_extract(duration, '^(\d+)[smh]$', 1) AS BIGINT), 0)
    * CASE right(duration, 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 END * 1000000 AS micros
FROM (SELECT *, coalesce(window_duration, '5m') AS duration FROM producers)
