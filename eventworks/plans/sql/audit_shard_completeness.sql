SELECT
    prefix, window_start, window_end, pane, shard_count,
    CAST(len([shard FOR shard IN shards IF shard < shard_count]) AS INTEGER) AS shards_found,
    coalesce(array_to_string([n FOR n IN range(shard_count) IF NOT list_contains(shards, n)], ','), '')
        AS missing_shards,
    lines,
    CAST(floor((epoch_us(closed) - epoch_us(window_end)) / 1000000) AS BIGINT) AS closed_after_seconds
FROM (
    SELECT prefix, window_start, window_end, pane, shard_count,
        list(DISTINCT shard) AS shards, count(*) AS lines, max(modified_time) AS closed
    FROM ${published_lines}
    GROUP BY ALL
)
