"""Test the quality classifier on held-out labels, and site-level pooling on corpora with known site effects."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from eventworks.llm import quality, queries
from eventworks.llm.classifier import fit_quality_model
from eventworks.sources.tables import read_tables
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_pandas, collect_rows

SITES_SCHEMA = "doc_id bigint, site string, folder string, text string"
LABELS_SCHEMA = "doc_id bigint, quality int"


class StubClassifier:
    """Classifier stub that parses each text as its log-odds score."""

    base_rate = 0.5

    def log_odds(self, text_col):
        return col(text_col).cast("double")


def get_pooled_scores(spark, rows):
    documents = create_df(
        spark, SITES_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    scored_df = quality.score_quality(documents, StubClassifier(), "site", "folder")
    return (
        collect_pandas(scored_df)
        .drop_duplicates(["site", "folder", "text"])
        .set_index(["site", "folder", "text"])
    )


def test_accuracy_on_held_out_labels(spark, recorded):
    documents, labels = read_tables(spark, recorded, "documents", "labels")
    model = fit_quality_model(
        documents, labels.where("doc_id % 2 = 0"), max_training_rows=150
    )
    held_out = quality.score_quality(documents, model, "source", "lang").drop("quality")
    held_out = collect_pandas(held_out.join(labels.where("doc_id % 2 = 1"), "doc_id"))
    retention_rate = held_out.groupby("quality").kept.mean()
    assert retention_rate[1] >= 0.98 and retention_rate[0] <= 0.1


def test_query_scores_every_document(spark, recorded):
    scores = collect_pandas(queries.quality_classifier(spark, recorded))
    assert (
        sorted(scores.doc_id) == list(range(1_000)) and 0.8 < scores.kept.mean() < 0.9
    )


def test_site_priors_resolve_borderline_scores_and_shrink_for_sparse_sites(
    spark, as_if_huge
):
    def make_pages(site, folder, num_good, num_bad):
        return (
            [(site, folder, "4")] * num_good
            + [(site, folder, "-4")] * num_bad
            + [(site, folder, "0")]
        )

    rows = [
        row
        for n in range(12)
        for folder in "abc"
        for row in make_pages(f"good{n}", folder, 27, 3)
    ]
    rows += [
        row
        for n in range(12)
        for folder in "abc"
        for row in make_pages(f"spam{n}", folder, 3, 27)
    ]
    rows += (
        make_pages("good0", "forum", 2, 60)
        + make_pages("good1", "new", 0, 0)
        + make_pages("spam1", "new", 0, 0)
    )
    rows += make_pages("tiny", "a", 0, 1) + [("alone", "a", "2"), ("spam2", "a", "12")]
    scores = get_pooled_scores(spark, rows).quality
    assert scores["good2", "a", "0"] > 0.8 and scores["spam2", "a", "0"] < 0.2
    assert scores["good0", "forum", "0"] < 0.4 < 0.7 < scores["good0", "a", "0"]
    assert scores["good1", "new", "0"] > 0.8 and scores["spam1", "new", "0"] < 0.2
    assert scores["spam2", "a", "0"] < scores["tiny", "a", "0"] < 0.5
    assert scores["alone", "a", "2"] == pytest.approx(1 / (1 + math.exp(-2)), abs=0.01)
    assert scores["spam2", "a", "12"] > 0.99


def test_filter_matches_kept_flag(spark, as_if_huge):
    # IDs are null or duplicated across sites and texts. The borderline text "0" is classified by its site prior.
    texts_by_site = {
        "good": ["4"] * 9 + ["-9", "0"],
        "spam": ["-4"] * 9 + ["9", "0"],
        None: ["5", "-5"],
    }
    rows = [
        (doc_id, site, None, text)
        for site, texts in texts_by_site.items()
        for text in texts
        for doc_id in (None, 0, 1)
    ]
    documents = with_conflicting_columns(create_df(spark, SITES_SCHEMA, rows))
    filtered_df = quality.filter_by_quality(
        documents, StubClassifier(), "site", "folder"
    )
    scored_df = quality.score_quality(documents, StubClassifier(), "site", "folder")
    assert filtered_df.columns == documents.columns
    filtered_rows = [row[:4] for row in collect_rows(filtered_df)]
    assert_same_rows(
        filtered_rows,
        scored_df.where("kept").select("doc_id", "site", "folder", "text"),
    )
    assert (None, "good", None, "0") in filtered_rows and (
        None,
        "spam",
        None,
        "0",
    ) not in filtered_rows


def test_shrinkage_estimate_recovers_known_variance_components(spark):
    rng, rows = np.random.default_rng(0), []
    for host, host_mean in enumerate(rng.normal(0.5, 0.05, 600)):
        for path_mean in rng.normal(host_mean, 0.025, rng.integers(1, 9)):
            scores = rng.normal(path_mean, 0.2, rng.integers(1, 200))
            rows.append((str(host), float(len(scores)), scores.sum(), scores @ scores))
    fit = quality.estimate_shrinkage(
        create_df(spark, "host string, size double, total double, squares double", rows)
    )
    assert (fit.mean, fit.host_strength, fit.path_strength) == pytest.approx(
        (0.5, 16, 64), rel=0.2
    )


def test_extracts_host_and_path_prefix_from_urls(spark):
    urls = [
        "https://WWW.Example.org:80/blog/2020/a?x=/y/",
        "http://m.example.org/top.html",
        "not a url",
        None,
    ]
    sites_df = create_df(spark, "url string", zip(urls)).select(
        quality.extract_host("url"), quality.extract_path_prefix("url")
    )
    assert collect_rows(sites_df) == [
        ("example.org", "blog"),
        ("m.example.org", ""),
        (None, None),
        (None, None),
    ]


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1004, 1)],
        [
            (1004, 1),
            (1004, 1),
            (1005, 0),
            (1005, 1),
            (1001, 0),
            (None, 0),
            (1009, None),
            (7, 1),
        ],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    documents = with_conflicting_columns(make_corpus(spark, edge_case_rows()))
    model = fit_quality_model(documents, create_df(spark, LABELS_SCHEMA, labels))
    scored_df = quality.score_quality(documents, model, col("doc_id") % 2, lit(None))
    assert_conflicting_columns_preserved(scored_df)
    scores = collect_pandas(scored_df)
    assert len(scores) == len(edge_case_rows()) and scores.quality.between(0, 1).all()
    assert scores.kept.all() == (len(labels) < 2)


def test_handles_empty_input(spark):
    model = fit_quality_model(
        make_corpus(spark, []), create_df(spark, LABELS_SCHEMA, [(1, 1)])
    )
    assert (
        collect_rows(
            quality.score_quality(make_corpus(spark, []), model, "text", "text")
        )
        == []
    )
