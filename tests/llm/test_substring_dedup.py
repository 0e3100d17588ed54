"""Test substring deduplication against a brute-force index of every sliding window of words."""

import random

import pytest

from eventworks.llm import phrase_census, routing, substring_dedup
from eventworks.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def split_words(text):
    return tuple((text or "").encode().split())


def brute_force(rows, width):
    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split_words(text)
        for start in range(len(words) - width + 1):
            min_doc_id_by_window.setdefault(words[start : start + width], doc_id)
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1) if doc_id is not None else ():
            if min_doc_id_by_window[words[start : start + width]] < doc_id:
                removed.update(range(start, start + width))
        yield doc_id, tuple(
            word for pos, word in enumerate(words) if pos not in removed
        ), len(words), len(removed)


def assert_matches_brute_force(spark, rows, width):
    actual = collect_rows(
        remove_repeated_passages(make_corpus(spark, rows), width, shard_words=50)
    )
    assert_same_rows(
        [(doc_id, split_words(text), *counts) for doc_id, text, *counts, _ in actual],
        brute_force(rows, width),
    )


@pytest.fixture
def censuses(monkeypatch):
    """Record the seed of each `take_census` call. A retry means the automata missed a match on the first pass."""
    seeds = []
    take_census = substring_dedup.take_census
    monkeypatch.setattr(
        substring_dedup,
        "take_census",
        lambda *args: seeds.append(args[-1]) or take_census(*args),
    )
    return seeds


def test_matches_hand_computed_example(spark):
    rows = [
        (1, "a b c d"),
        (2, "x\ty  a b\nc z\nb c d"),
        (3, "y a b"),
        (4, "p q r p q r A b c"),
        (5, "aa b c"),
    ]
    expected = [
        (1, "a b c d", 4, 0, []),
        (2, "x\ty  z\n", 9, 6, [{"start": 2, "end": 5}, {"start": 6, "end": 9}]),
        (3, "", 3, 3, [{"start": 0, "end": 3}]),
        (4, "p q r p q r A b c", 9, 0, []),
        (5, "aa b c", 3, 0, []),
    ]
    assert_same_rows(
        remove_repeated_passages(make_corpus(spark, rows), window_words=3), expected
    )


def test_handles_duplicates_quotations_and_edge_case_rows(spark, as_if_huge, censuses):
    rng = random.Random(2)
    source_words = random_text("quoted", 5_000).split()
    rows = [(0, " ".join(source_words)), *edge_case_rows()]
    for doc_id in range(1, 150):
        start = rng.randrange(len(source_words))
        quote = [
            word
            for word in source_words[start : start + rng.choice([12, 13, 14, 1_500])]
            if rng.random() > 0.01
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        random_text(doc_id, rng.randrange(1_100)),
                        *quote,
                        random_text("everywhere", 20),
                    ]
                ),
            )
        )
    assert_matches_brute_force(spark, rows, 13)
    assert censuses == [0]


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 500), (3, 6), (8, 2)])
def test_handles_overlapping_and_periodic_repeats(
    spark, monkeypatch, censuses, width, vocabulary
):
    monkeypatch.setattr(phrase_census, "LOAD_WORDS", 300)
    rows = [
        (doc_id, random_text(doc_id, doc_id * 7 % 60, vocabulary))
        for doc_id in range(120)
    ]
    rows += [
        (200 + period, f"{random_text(0, period, vocabulary)} " * 700)
        for period in (1, 2, 5)
    ]
    assert_matches_brute_force(spark, rows, width)
    assert censuses == [0]


def test_matches_brute_force_with_hub_routing(spark, monkeypatch, censuses):
    monkeypatch.setattr(routing, "MAX_DIRECT_BUCKETS", 4)
    monkeypatch.setattr(routing, "MAX_TASKS", 3)
    monkeypatch.setattr(phrase_census, "LOAD_WORDS", 300)
    assert_matches_brute_force(
        spark,
        [(doc_id, random_text(doc_id, 40, vocabulary=9)) for doc_id in range(120)]
        + edge_case_rows(),
        4,
    )
    assert censuses == [0]


def test_unchanged_documents_use_python_udf_only_in_filter(spark, as_if_huge):
    deduped_df = remove_repeated_passages(
        make_corpus(spark, [(1, "a b"), (2, "a b c"), (3, " d\u00a0e\x0bf")]),
        window_words=2,
    )
    bypass_plan = (
        deduped_df._jdf.queryExecution().optimizedPlan().children().apply(1).toString()
    )
    assert bypass_plan.count("ArrowEvalPython") == 1
    assert_same_rows(
        deduped_df.select("doc_id", "n_words", "n_removed"),
        [(1, 2, 0), (2, 3, 2), (3, 2, 0)],
    )


def test_handles_very_long_words(spark):
    rows = [
        (doc_id, f"a {'x' * 1_000_000}{suffix} b")
        for doc_id, suffix in enumerate("yyz")
    ]
    assert_matches_brute_force(
        spark,
        rows
        + [
            (doc_id, random_text("wide", 2_000).replace("w", "w" * 40))
            for doc_id in (5, 6)
        ],
        3,
    )


def test_hash_collisions_trigger_retry_without_changing_result(
    spark, monkeypatch, censuses
):
    original_hashes = phrase_census.word_hashes
    monkeypatch.setattr(
        phrase_census,
        "word_hashes",
        lambda words, seed: original_hashes(words, seed) >> (0 if seed else 62),
    )
    assert_matches_brute_force(
        spark,
        [(doc_id, random_text(doc_id, 25, vocabulary=7)) for doc_id in range(60)],
        4,
    )
    assert censuses == [0, 1]


def test_handles_extra_columns_and_empty_input(spark):
    assert_conflicting_columns_preserved(
        remove_repeated_passages(
            with_conflicting_columns(make_corpus(spark, edge_case_rows()))
        )
    )
    assert collect_rows(remove_repeated_passages(make_corpus(spark, []))) == []
    assert collect_rows(remove_repeated_passages(make_corpus(spark, [(1, None)]))) == [
        (1, None, 0, 0, [])
    ]
