"""Test source mixing against the Poisson distribution and the target mixture proportions."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from eventworks.llm.mixing import mix_sources, poisson_quantile
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_distribution,
    assert_uncorrelated,
    collect_pandas,
    collect_rows,
)


@pytest.fixture
def documents(spark):
    source = "CASE WHEN id < 100 THEN 'rare' WHEN id < 4000 THEN NULL WHEN id < 5000 THEN 'unwanted' ELSE 'hot' END"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('é', int(id % 9)) AS text", f"{source} AS source"
    )


def byte_fractions(pdf):
    bytes_by_source = (2 * pdf.text.str.len() + 1).groupby(pdf.source.fillna("")).sum()
    return bytes_by_source / bytes_by_source.sum()


@pytest.mark.parametrize("rate", [0.01, 1.0, 7.5, 5_000.0])
def test_counts_follow_poisson_distribution(spark, rate):
    counts_df = spark.range(40_000).select(poisson_quantile(xxhash64("id"), lit(rate)))
    pmf = [
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(6_000)
    ]
    assert_matches_distribution(
        [count for (count,) in collect_rows(counts_df)],
        lambda k: np.cumsum([0, *pmf])[k + 1],
        discrete=True,
    )


def test_sources_match_target_proportions(documents, as_if_huge):
    mixed_pdf = collect_pandas(
        mix_sources(documents, {"rare": 3, "": 2, "hot": 5, "absent": 9}, epochs=2)
    )
    assert byte_fractions(mixed_pdf).to_dict() == pytest.approx(
        {"rare": 0.3, "": 0.2, "hot": 0.5}, abs=0.01
    )
    assert len(mixed_pdf) == pytest.approx(40_000, rel=0.03)
    assert all(
        sorted(copies) == list(range(len(copies)))
        for _, copies in mixed_pdf.groupby("doc_id")["copy"]
    )


def test_temperature_upsamples_small_sources(documents):
    weights = np.sqrt(byte_fractions(collect_pandas(documents)))
    mixed_pdf = collect_pandas(mix_sources(documents, temperature=2))
    assert byte_fractions(mixed_pdf).to_dict() == pytest.approx(
        (weights / weights.sum()).to_dict(), abs=0.015
    )


def test_shuffle_order_depends_on_seed_not_partitioning(documents):
    orderings = [
        collect_pandas(mix_sources(documents.repartition(n), seed=seed)).doc_id
        for n, seed in ((1, 0), (7, 0), (7, 1))
    ]
    assert list(orderings[0]) == list(orderings[1]) != list(orderings[2])
    assert_uncorrelated(orderings[0], range(len(orderings[0])))


def test_output_is_sorted_across_balanced_partitions_sized_by_task_bytes(documents):
    mixed_pdf = collect_pandas(
        mix_sources(documents, epochs=2, task_bytes=18_000).withColumn(
            "task", spark_partition_id()
        )
    )
    partition_sizes = mixed_pdf.groupby("task").size()
    assert mixed_pdf.shuffle_key.is_monotonic_increasing
    assert (
        len(partition_sizes) == 20
        and partition_sizes.max() < 1.2 * partition_sizes.min()
    )


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    mixed_df = mix_sources(
        with_conflicting_columns(make_corpus(spark, edge_case_rows())),
        epochs=20,
        source=lit(None),
    )
    assert_conflicting_columns_preserved(mixed_df)
    assert set(collect_rows(mixed_df.select("doc_id", "text"))) == set(edge_case_rows())
    assert collect_rows(mix_sources(make_corpus(spark, []), source="text")) == []
    assert (
        collect_rows(
            mix_sources(make_corpus(spark, edge_case_rows()), {}, source="doc_id")
        )
        == []
    )


@pytest.mark.parametrize(
    "bad",
    [
        {"weights": {"a": -1}},
        {"weights": {"a": math.nan}},
        {"temperature": 0},
        {"epochs": -1},
    ],
)
def test_rejects_invalid_options(documents, bad):
    with pytest.raises(ValueError):
        mix_sources(documents, **bad)
