"""Predict an event's actor from its postal code and measures with a count-based naive Bayes classifier.

The model is two count tables, so training is an aggregation, prediction is a join, and both are deterministic
regardless of partitioning.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    map_from_entries,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from eventworks.functions.columns import finite
from eventworks.operators.events import deduplicate_messages
from eventworks.operators.joins import lookup_join
from eventworks.schemas import MEASURES
from eventworks.storage import PathLike, SharedPath, materialize

# Measures are binned by sign and power of two, with one extra bin for missing values.
OCTAVES = 32
BINS_PER_MEASURE = 2 * OCTAVES + 1
SMOOTHING = 0.5
# Candidate weights of the measures relative to the postal code. Validation picks one, so measures count only if useful.
MEASURE_WEIGHTS = (0.0, 0.5, 1.0)
VALIDATION_FOLDS = 4
ANY_LOCATION = "anywhere"


def build_examples(events: DataFrame) -> DataFrame:
    """Return one row per message with its ``actor`` label, if known, and the ``place`` and ``bins`` features."""

    def bin_index(index: int, name: str) -> Column:
        octave = least(
            greatest(floor(log2(F.abs(name))) + OCTAVES // 2, lit(0)), lit(OCTAVES - 1)
        )
        offset = (
            when(finite(name).isNull(), 2 * OCTAVES)
            .when(col(name) < 0, OCTAVES + octave)
            .otherwise(octave)
        )
        return (index * BINS_PER_MEASURE + offset).cast("int")

    location = concat(lit("zip "), col("location.zip"))
    bins = array(*(bin_index(index, name) for index, name in enumerate(MEASURES)))
    return deduplicate_messages(
        events, "actor", location.alias("place"), bins.alias("bins")
    )


class ActorClassifier:
    """A trained naive Bayes model persisted in a directory."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self._spark = spark
        self._path = SharedPath(spark, path)

    @classmethod
    def train(cls, labelled: DataFrame, path: PathLike) -> ActorClassifier:
        """Train on labelled `build_examples` rows, tune the measure weight, and save the model to a new directory.

        Counts are stored both for the full dataset and with the validation split excluded, so a single pass trains
        the final model and the one used for tuning.
        """
        model = cls(labelled.sparkSession, path)
        held_out = pmod(xxhash64("message_id"), VALIDATION_FOLDS) == 0
        counts = [count("*").alias("all"), count_if(~held_out).alias("tuning")]
        df = labelled.withColumnRenamed("actor", "candidate")

        locations = df.withColumn(
            "place", explode(array("place", lit(ANY_LOCATION)))
        ).dropna(subset=["place"])
        locations.groupBy("place", "candidate").agg(*counts).write.parquet(
            (model._path / "places").uri
        )
        bins = (
            df.withColumn("bin", explode("bins"))
            .groupBy("candidate", "bin")
            .agg(*counts)
        )
        log_probs = (
            _log_shares(count_col).alias(count_col) for count_col in ("all", "tuning")
        )
        bins.groupBy("candidate").agg(*log_probs).write.parquet(
            (model._path / "bins").uri
        )

        predictions = model._guesses(
            labelled.filter(held_out), "tuning", MEASURE_WEIGHTS
        )
        is_correct = (
            col("guesses")[index] == col("actor")
            for index in range(len(MEASURE_WEIGHTS))
        )
        correct_counts = predictions.agg(*map(count_if, is_correct)).first()
        settings = {
            "measure_weight": MEASURE_WEIGHTS[correct_counts.index(max(correct_counts))]
        }
        (model._path / "settings.json").write_text(json.dumps(settings))
        return model

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return ``message_id``, ``actor`` and ``predicted_actor`` for each `build_examples` row."""
        weight = json.loads((self._path / "settings.json").read_text())[
            "measure_weight"
        ]
        predictions = self._guesses(examples, "all", [weight])
        return predictions.select(
            "message_id", "actor", col("guesses")[0].alias("predicted_actor")
        )

    def evaluate(self, predictions: DataFrame) -> float | None:
        """Return the accuracy of `predict` output for held-out examples, and save it alongside the model."""
        accuracy = avg((col("predicted_actor") == col("actor")).cast("int"))
        report = predictions.agg(
            count("*").alias("examples"), accuracy.alias("accuracy")
        ).first()
        reports_dir = self._path / "accuracy"
        (reports_dir / f"{len(reports_dir.names())}.json").write_text(
            json.dumps(report.asDict())
        )
        return report.accuracy

    def _guesses(
        self, df: DataFrame, count_col: str, weights: Sequence[float]
    ) -> DataFrame:
        """Predict one actor per weight from those seen at each row's location, or from all actors if it is unseen.

        Each row is joined to a single array of its location's candidates, which are then scored within the row.
        """
        locations = self._spark.read.parquet((self._path / "places").uri).filter(
            col(count_col) > 0
        )
        bins = self._spark.read.parquet((self._path / "bins").uri).select(
            "candidate", col(count_col).alias("log_shares")
        )
        needs_scoring = size("candidates") > 1 if any(weights) else lit(False)
        lookup = (
            lookup_join(locations, bins, ["candidate"], ["place"])
            .groupBy("place")
            .agg(
                min_by("candidate", struct(-col(count_col), "candidate")).alias(
                    "commonest"
                ),
                collect_list(
                    struct("candidate", log(count_col).alias("prior"), "log_shares")
                ).alias("candidates"),
            )
        )
        # Where the measures cannot change the prediction, keep only the most frequent actor to shrink the join.
        lookup = materialize(
            lookup.withColumn("candidates", when(needs_scoring, col("candidates"))),
            "candidates",
        )
        df = lookup_join(
            df,
            lookup.selectExpr("place", "place AS seen_place"),
            ["place"],
            ["message_id"],
            "left",
        )
        df = df.withColumn("place", coalesce("seen_place", lit(ANY_LOCATION)))
        df = lookup_join(df, lookup, ["place"], ["message_id"], "left")

        def select_best(weight: float) -> Column:
            def score_candidate(x: Column) -> Column:
                log_likelihood = sum(
                    x["log_shares"][col("bins")[index]]
                    for index in range(len(MEASURES))
                )
                return struct(
                    (-x["prior"] - weight * log_likelihood).alias("cost"),
                    x["candidate"].alias("candidate"),
                )

            return coalesce(
                array_min(transform("candidates", score_candidate))["candidate"],
                "commonest",
            )

        return df.select(
            "message_id", "actor", array(*map(select_best, weights)).alias("guesses")
        )


def _log_shares(count_col: str) -> Column:
    """Aggregate one actor's bin counts into an array of smoothed log probabilities, indexed by bin."""
    counts = map_from_entries(collect_list(struct("bin", count_col)))
    total = F.sum(count_col) / len(MEASURES) + SMOOTHING * BINS_PER_MEASURE
    all_bins = sequence(lit(0), lit(len(MEASURES) * BINS_PER_MEASURE - 1))
    return transform(
        all_bins,
        lambda index: log((coalesce(counts[index], lit(0)) + SMOOTHING) / total),
    )
