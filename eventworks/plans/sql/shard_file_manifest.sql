WITH windows AS (
    SELECT
        producer_id, output_directory, micros,
        coalesce(num_shards, 1) AS shards,
        coalesce(filename_prefix, 'output') AS prefix,
        coalesce(filename_suffix, '') AS suffix,
        coalesce(shard_template, 'W-P-SS-of-NN') AS template,
        tick_time - to_microseconds((epoch_us(tick_time) % micros + micros) % micros) AS window_start,
        count(*) AS window_ticks
    FROM ticks JOIN ${window_lengths} USING (producer_id)
    WHERE micros IS NOT NULL
    GROUP BY ALL
), files AS (
    SELECT *, timezone('UTC', window_start) AS opens, opens + to_microseconds(micros) AS closes,
        CAST(unnest(range(shards)) AS INTEGER) AS shard
    FROM windows
)
SELECT
    producer_id, window_start, shard,
    output_directory
        .replace('YYYY', strftime(closes, '%Y')).replace('MM', strftime(closes, '%m'))
        .replace('DD', strftime(closes, '%d')).replace('HH', strftime(closes, '%H')) AS directory,
    concat(prefix, array_to_string([
        CASE token[1]
            WHEN 'W' THEN strftime(opens, '%Y%m%dT%H%M%SZ-') || strftime(closes, '%Y%m%dT%H%M%SZ')
            WHEN 'P' THEN 'pane-0'
            WHEN 'S' THEN printf('%0*d', length(token), shard)
            WHEN 'N' THEN printf('%0*d', length(token), shards)
            ELSE token
        END
        FOR token IN regexp_extract_all(template, '(?s)S+|N+|.')
    ], ''), suffix) AS file_name,
    window_ticks
FROM files
