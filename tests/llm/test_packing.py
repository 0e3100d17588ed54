"""Test tokenization against the tokenizers library, and packing with exhaustive search and round trips."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventworks.llm import packing, queries, tokens
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows, run_sql

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85\u00a0\u2028.,!?'\"<|>-_019aAsStTÀßÿ×İΣς\u0301\u030c😀",
    *("'ll", "J", "<|endoftext|>", "word", "Über"),
]


def reference_token_ids(name, texts):
    encodings = Tokenizer.from_file(str(tokens.tokenizer_file(name))).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(queries.TOKENIZER, [text or "" for _, text in rows])
    ):
        ids = np.array([*ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 500)
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    texts += [
        f"a{chr(first)}{chr(second)}"
        for first in range(256)
        for second in range(32, 256, 3)
    ]
    encode = tokens.build_text_encoder(tokens.tokenizer_file(name).read_text("utf-8"))
    assert [
        np.frombuffer(encode(text.encode()), "<u4").tolist() for text in texts
    ] == reference_token_ids(name, texts)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_best_subset_sum_matches_exhaustive_search(lengths, capacity):
    selected = packing.best_subset_sum(
        sorted(Counter(lengths).items(), reverse=True), capacity
    )
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= Counter(lengths) and sum(selected) == max(
        total for total in sums if total <= capacity
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(0, 10**12)))
def test_bin_plan_is_compact_and_assigns_each_piece_once(counts):
    plan = packing.plan_bins(counts, 64)
    assigned = Counter()
    for pattern, num_bins in plan:
        assert num_bins > 0 and sum(pattern.elements()) <= 64
        assigned.update({length: count * num_bins for length, count in pattern.items()})
    assert assigned == Counter(counts) and len(plan) <= 64 * 8


def test_minimum_slack_uses_fewer_bins_than_greedy_packing():
    # Taking the longest piece that fits would pair 5 with 4 and need three bins.
    assert (
        sum(num_bins for _, num_bins in packing.plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10))
        == 2
    )


def test_edge_case_rows_round_trip_through_packing(spark, as_if_huge):
    rows = (
        edge_case_rows()
        + [(doc_id, random_text(doc_id % 50, doc_id % 50 % 9)) for doc_id in range(400)]
        + [(7, "a " * 63)]
    )
    pieces_df = tokens.tokenize_into_pieces(
        make_corpus(spark, rows), tokens.tokenizer_file(queries.TOKENIZER), 64, end_id=0
    )
    packed_df = packing.pack_pieces(with_conflicting_columns(pieces_df), 64)
    assert_conflicting_columns_preserved(packed_df)
    expected = list(expected_pieces(rows, 64))
    assert_same_rows(packed_df.select(*pieces_df.columns), expected)

    sequences = collect_rows(packing.assemble_sequences(packed_df))
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    unpacked = [
        (doc_id, ids[4 * start : 4 * end])
        for _, length, ids, doc_ids, offsets in sequences
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], length])
    ]
    assert_same_rows(unpacked, [(doc_id, ids) for doc_id, *_, ids in expected])


def test_packing_is_near_optimal_on_recorded_documents(spark, recorded):
    packed_df = queries.best_fit_packing(spark, recorded)
    expected = list(
        expected_pieces(
            collect_rows(run_sql(recorded, "SELECT doc_id, text FROM documents")), 2048
        )
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected],
    )
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= math.ceil(sum(length for *_, length, _ in expected) / 2048) + 1
    )


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    schema = "doc_id bigint, piece int, length bigint"
    assert collect_rows(packing.pack_pieces(create_df(spark, schema, []), 8)) == []
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            create_df(spark, schema, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)]), 8
        )
