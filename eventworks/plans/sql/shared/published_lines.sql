SELECT
    file_path, line_text, modified_time, part.prefix AS prefix,
    timezone('UTC', try_strptime(part.opens, '%Y%m%dT%H%M%SZ')) AS window_start,
    timezone('UTC', try_strptime(part.closes, '%Y%m%dT%H%M%SZ')) AS window_end,
    TRY_CAST(part.pane AS INTEGER) AS pane,
    TRY_CAST(part.shard AS INTEGER) AS shard,
    TRY_CAST(part.shards AS INTEGER) AS shard_count
FROM (
    SELECT *, regexp_extract(
        file_path,
        '([^/]*)(\d{8}T\d{6}Z)-(\d{8}T\d{6}Z)-pane-(\d+)-(\d+)-of-(\d+)\.json$',
        ['prefix', 'opens', 'closes', 'pane', 'shard', 'shards']
    ) AS part
    FROM file_lines
)
WHERE window_start IS NOT NULL AND window_end IS NOT NULL
