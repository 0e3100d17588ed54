"""Small synthetic test corpora covering edge cases that operators often mishandle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key line dropped text_hash variant spans cut content digest serial size keeper fingerprint leads number "
    "unnamed host path log_odds draw rate target copies rank share position key_0 _block _salt _left a.b"
).split()

Row = tuple[int | None, str | None]


def random_text(seed: object, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows() -> list[Row]:
    """Return rows covering nulls, blanks, long text, duplicate rows and IDs, extreme IDs and non-ASCII whitespace."""
    shared_text = random_text("shared", 30)
    return [
        (None, shared_text),
        (None, None),
        (-(2**63), f"{random_text('lowest', 20)}\n{random_text('both ends', 15)}"),
        (2**63 - 1, f"{random_text('both ends', 15)}\n{random_text('highest', 20)}"),
        (1001, None),
        (1002, ""),
        (1003, " \t\n\x0b\x0c\r"),
        (1004, shared_text),
        (1004, shared_text),
        (1004, f"{random_text('twin', 20)}\n{shared_text}"),
        (1005, shared_text),
        (1005, shared_text),
        (1005, f"{shared_text}\n{random_text('twin', 20)}\nown end"),
        (1006, shared_text.replace(" ", " \t\r\n\x0b\x0c")),
        (1007, shared_text.replace(" ", "\u00a0")),
        (1008, f"\ufeffÄÖ İß 😀 \x00 \x1c \x85 \u2028\n{shared_text.upper()}"),
        (1009, f"{random_text('long', 40_000)}\n{shared_text}"),
    ]


def make_corpus(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 5
) -> DataFrame:
    return create_df(spark, SCHEMA, rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    distinct_rows = (
        result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert [list(row) for row in distinct_rows] == [CONFLICTING_COLUMNS]
