"""Tokenize documents and split the token ids into pieces for sequence packing."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.models import BPE

from eventworks.llm.arrays import RowSchema, iter_utf8

ID_BYTES = 4
MAX_CACHED_WORDS = 690_000
MAX_CACHED_WORD_BYTES = 64

PIECE_SCHEMA = RowSchema(
    doc_id=pa.int64(),
    piece=pa.int32(),
    start=pa.int64(),
    length=pa.int64(),
    ids=pa.binary(),
)

# Normalizer and pre-tokenizer config of word-level BPE files. It drops whitespace and never merges across it, so a
# text's ids are the concatenation of its words' ids.
WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# With that config, a run of Latin-1 letters is one pre-token, and a trailing run of this punctuation is another.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str | Path, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of ``max_tokens`` only if it exceeds that length.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` and ``length`` in tokens, and ``ids`` as little-endian uint32
    values. ``tokenizer_path`` is a JSON file for the ``tokenizers`` library; executors do not need a local copy.

    A null or empty text yields only the end id, and no text is truncated. Every row produces its own pieces, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty input produces empty output.
    """
    if max_tokens < 1:
        raise ValueError("capacity must be positive")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode, packed_end_id = None, _pack_ids([end_id])
        for batch in batches:
            encode = encode or build_text_encoder(tokenizer_broadcast.value)
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), iter_utf8(batch["text"])
            ):
                ids = encode(text) + packed_end_id
                for piece_index, start in enumerate(
                    range(0, len(ids) // ID_BYTES, max_tokens)
                ):
                    piece_bytes = ids[
                        start * ID_BYTES : (start + max_tokens) * ID_BYTES
                    ]
                    yield doc_id, piece_index, start, len(
                        piece_bytes
                    ) // ID_BYTES, piece_bytes

    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        lambda batches: PIECE_SCHEMA.batches(tokenize_partition(batches)),
        PIECE_SCHEMA.schema,
    )


def build_text_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text as packed ids. Word-level tokenizers use a per-word cache."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if isinstance(tokenizer.model, BPE):
        # The built-in cache outlives the model, so a worker would leak a few megabytes per task.
        tokenizer.model._resize_cache(0)

    def encode_uncached(text: bytes) -> bytes:
        return _pack_ids(
            tokenizer.encode(
                text.decode("utf-8", "replace"), add_special_tokens=False
            ).ids
        )

    config = {
        name: json.loads(step.__getstate__())
        for name in WORD_LEVEL_CONFIG
        if (step := getattr(tokenizer, name))
    }
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if config == WORD_LEVEL_CONFIG and all(
        re.fullmatch(r"<\S+>", token.content) for token in added_tokens
    ):
        return _WordCache(tokenizer, encode_uncached).encode
    return encode_uncached


class _WordCache(dict):
    """Cache of packed ids by word. Plain words are mapped to the byte-level alphabet and passed directly to the model."""

    def __init__(self, tokenizer: Tokenizer, encode_uncached: Callable[[bytes], bytes]):
        self._model = tokenizer.model
        self._encode_whole = encode_uncached
        letter_codes = (code for code in range(256) if PLAIN_WORD.fullmatch(chr(code)))
        self._spelling = {
            code: tokenizer.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
            for code in letter_codes
        }

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        plain_match = PLAIN_WORD.fullmatch(word.decode("utf-8", "replace"))
        if not plain_match:
            ids = self._encode_whole(word)
        elif (normalized := plain_match[1].lower()) != plain_match[0]:
            ids = self[normalized.encode()] + self[plain_match[2].encode()]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(
                        normalized.translate(self._spelling)
                    )
                ]
            )
        if len(self) >= MAX_CACHED_WORDS:
            # Evict the newest entries, since the earliest words tend to be the most frequent.
            for _ in range(MAX_CACHED_WORDS // 4):
                self.popitem()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
