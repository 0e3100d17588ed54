"""Test exact deduplication against a pure-Python reference implementation."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit, lower

from eventworks.llm.exact_dedup import find_duplicates, mark_duplicates
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append((doc_id, text))
    for group in groups.values():
        group.sort(key=lambda row: (row[0] is not None, row[0]), reverse=True)
        for rank, row in enumerate(group):
            yield *row, group[0][0], len(group), rank == 0


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 8])
def test_marks_duplicates_in_skewed_small_and_edge_case_groups(
    spark, as_if_huge, max_filter_bytes
):
    rows = [
        (2_000 + n, "hot" if n % 3 == 0 else f"text {n % 800}") for n in range(900)
    ] + edge_case_rows()
    rows += [(None, "nameless"), (None, "nameless"), (1, "Hot"), (2, "hot ")]
    assert_same_rows(
        mark_duplicates(make_corpus(spark, rows), max_filter_bytes=max_filter_bytes),
        brute_force(rows),
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_find_duplicates_returns_hashes_instead_of_text(spark, as_if_huge, rows):
    expected = [
        (doc_id, sha256((text or "").encode()).hexdigest(), *rest)
        for doc_id, text, *rest in brute_force(rows)
    ]
    assert_same_rows(
        find_duplicates(with_conflicting_columns(make_corpus(spark, rows))), expected
    )


def test_unique_rows_are_not_shuffled(spark):
    marked_df = mark_duplicates(
        spark.range(1_000).selectExpr("id AS doc_id", "string(id % 990) AS text")
    )
    unique_branch_plan = (
        marked_df._jdf.queryExecution().sparkPlan().children().apply(0).toString()
    )
    assert not any(
        node in unique_branch_plan for node in ("Exchange", "Join", "Aggregate")
    )
    assert Counter(
        size for (size,) in collect_rows(marked_df.select("group_size"))
    ) == {1: 980, 2: 20}


def test_deduplicates_on_normalised_text(spark):
    marked_df = mark_duplicates(
        make_corpus(spark, [(1, "a"), (2, "A"), (3, "b")]), lower("text")
    )
    assert_same_rows(
        marked_df.filter("kept").select("doc_id", "text"), [(2, "A"), (3, "b")]
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    marked_df = mark_duplicates(
        with_conflicting_columns(make_corpus(spark, edge_case_rows())).withColumn(
            "KEPT", lit("old")
        )
    )
    assert_conflicting_columns_preserved(marked_df)
    assert [dtype for name, dtype in marked_df.dtypes if name.lower() == "kept"] == [
        "boolean"
    ]
    assert collect_rows(mark_duplicates(make_corpus(spark, []))) == []
