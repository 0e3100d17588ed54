"""Test the built-in queries on the recorded tables against reference SQL or their documented invariants."""

import zlib
from collections import Counter

import pytest

from eventworks.llm import queries, sql
from tests.support import assert_same_rows, collect_rows, run_sql

SQL_REFERENCE_QUERIES = [
    "substring_dedup",
    "line_dedup",
    "exact_dedup",
    "maxscore_search",
    "warc_round_trip",
]


@pytest.mark.parametrize("name", SQL_REFERENCE_QUERIES)
def test_matches_reference_sql(spark, recorded, name):
    actual = getattr(queries, name)(spark, recorded)
    expected = run_sql(recorded, sql.load_sql(name))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, collect_rows(expected))


def test_sharding_covers_all_documents_with_balanced_shards_and_contiguous_slots(
    spark, recorded
):
    assignments = collect_rows(queries.feistel_sharding(spark, recorded))
    texts = collect_rows(
        run_sql(recorded, "SELECT doc_id, encode(text) FROM documents")
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in assignments], expected)
    sizes = Counter(shard for *_, shard, _, _ in assignments)
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert {row[4:] for row in assignments} == {
        (shard, slot, None) for shard in sizes for slot in range(sizes[shard])
    }
