"""Test line deduplication against a reference implementation that maps each line to its lowest document ID."""

import random

import pyarrow.parquet as pq
import pytest

from eventworks import storage
from eventworks.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def brute_force(rows):
    def normalise(line):
        return line.encode().strip().lower().decode()

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalise(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalise(line)) < 10
            or first_doc_ids[normalise(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_removes_duplicate_lines_across_documents(spark):
    rows = [
        (
            2,
            "\t ALL RIGHTS RESERVED\r\nshort one\nÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ\néééééééééé\nall rights  reserved\n",
        ),
        (
            1,
            "All rights reserved\nshort one\nAll rights reserved\nÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ",
        ),
        (3, "all rights reserved\nall rights reserved"),
    ]
    expected = [
        (2, "short one\nÉÉÉÉÉÉÉÉÉ\néééééééééé\nall rights  reserved\n", 7, 2),
        (*rows[1], 5, 0),
        (3, "", 2, 2),
    ]
    assert_same_rows(drop_repeated_lines(make_corpus(spark, rows)), expected)


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 8])
def test_handles_skewed_lines_and_edge_cases(spark, as_if_huge, max_filter_bytes):
    rng = random.Random(1)

    def make_line():
        return rng.choice(
            [
                "a common footer",
                f"line number {rng.randrange(900)}",
                f"Rare {rng.random()}",
                "",
            ]
        )

    rows = [
        (n, "\n".join(make_line() for _ in range(rng.randrange(9)))) for n in range(400)
    ] + edge_case_rows()
    rows += [
        (5_000 + stride, "\n".join(f"many lines {n * stride}" for n in range(20_000)))
        for stride in (1, 2)
    ]
    assert_same_rows(
        drop_repeated_lines(
            make_corpus(spark, rows), max_filter_bytes=max_filter_bytes
        ),
        brute_force(rows),
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    assert_conflicting_columns_preserved(
        drop_repeated_lines(
            with_conflicting_columns(make_corpus(spark, edge_case_rows()))
        )
    )
    assert collect_rows(drop_repeated_lines(make_corpus(spark, []))) == []
    assert collect_rows(drop_repeated_lines(make_corpus(spark, [(1, None)]))) == [
        (1, None, 1, 0)
    ]


def test_leaves_no_per_line_checkpoints_or_cached_data(spark, tmp_path, monkeypatch):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    num_docs, num_shared_lines = 40, 25
    footer = "\n".join(f"footer line {n}" for n in range(num_shared_lines))
    rows = [(n, f"the body of document {n}\n{footer}") for n in range(num_docs)]
    cached_before = get_cached_rdd_ids()
    monkeypatch.setattr(
        storage,
        "checkpoint_root",
        lambda session: storage.SharedPath(session, tmp_path),
    )
    deduplicated_df = drop_repeated_lines(make_corpus(spark, rows))
    assert (
        0
        < sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        <= num_docs + num_shared_lines
    )
    assert get_cached_rdd_ids() <= cached_before
    assert_same_rows(deduplicated_df, brute_force(rows))
