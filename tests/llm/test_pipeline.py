"""Test that each pipeline stage correctly transforms the output of the previous stage."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from eventworks.sources.tables import read_table
from eventworks.storage import materialize
from tests.llm import test_line_dedup, test_packing, test_simhash
from tests.llm.corpora import make_corpus, edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows


def test_stage_outputs_on_recorded_documents(spark, recorded):
    stage_df = source_df = read_table(spark, recorded, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = materialize(stage(spark, stage_df, recorded), "stage")
        assert (
            stage_df.dtypes == source_df.dtypes
            and stage_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(collect_rows(stage_df.select("doc_id", "text")))
    filtered, line_deduped, near_deduped, mixed = stage_outputs

    labels = collect_rows(read_table(spark, recorded, "labels"))
    filtered_by_id = dict(filtered)
    assert sum(
        (doc_id in filtered_by_id) != quality for doc_id, quality, _ in labels
    ) <= 0.01 * len(labels)
    assert_same_rows(
        line_deduped, [row[:2] for row in test_line_dedup.brute_force(filtered)]
    )
    canonical_ids = {
        canonical_id for *_, canonical_id in test_simhash.brute_force(line_deduped)
    }
    assert_same_rows(
        near_deduped, [row for row in line_deduped if row[0] in canonical_ids]
    )
    assert set(mixed) < set(near_deduped) and len(mixed) == pytest.approx(
        len(near_deduped), rel=0.15
    )

    packed_df = corpus_pipeline.run(spark, recorded)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        test_packing.expected_pieces(mixed, 2048),
    )
    assert test_packing.validate_and_count_sequences(packed_df, 2048) > 0


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    null_col = lit(None).cast("string")
    documents = make_corpus(spark, rows).withColumns(
        {"lang": null_col, "source": null_col, "n_chars": null_col.cast("long")}
    )
    with_conflicting_columns(documents).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, "doc_id bigint, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert (
        test_packing.validate_and_count_sequences(
            corpus_pipeline.run(spark, str(tmp_path)), 2048
        )
        > 0
    ) == bool(rows)
