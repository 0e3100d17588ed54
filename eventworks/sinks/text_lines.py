"""Prepare lines for Spark's text writer so that they round-trip unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat, lit, row_number, when

BYTE_ORDER_MARK = "\ufeff"


def repartition_by_file(
    lines: DataFrame, text_col: str, file_key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Colocate each file's lines in one partition, for a writer that is partitioned by ``file_key``.

    Readers strip a byte order mark (BOM) at the start of a file, so lines that begin with one are sorted last. If
    every line in a file begins with a BOM, the first gets an extra one for the reader to strip.
    """
    file_window = Window.partitionBy(*file_key).orderBy("_marked")
    needs_extra_bom = col("_marked") & (row_number().over(file_window) == 1)
    return (
        lines.repartition(num_partitions, *file_key)
        .withColumn("_marked", col(text_col).startswith(BYTE_ORDER_MARK))
        .withColumn(
            text_col,
            when(needs_extra_bom, concat(lit(BYTE_ORDER_MARK), text_col)).otherwise(
                col(text_col)
            ),
        )
        .drop("_marked")
    )
