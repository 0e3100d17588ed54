"""Models fitted to the raw events, used to write specs and load tests that simulate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from eventworks.models import (
    clustering,
    likelihood,
    mixture,
    regression,
    spec_inference,
)
from eventworks.models.actor_classifier import ActorClassifier, build_examples
from eventworks.operators import walk_steps
from eventworks.plans.reporting import log
from eventworks.sources.tables import read_table
from eventworks.storage import materialize, create_scratch_folder


def fit_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the foreign key cardinality and skew that reproduce each actor's user distribution."""
    return likelihood.key_skew_fit(read_table(spark, data_dir, "raw_events"))


def fit_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the shape and rate of a gamma distribution to each producer's ``v5``."""
    return likelihood.gamma_fit(read_table(spark, data_dir, "raw_events"))


def fit_walk_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drift and step standard deviation of each producer's Gaussian walks."""
    return walk_steps.compute_step_stats(read_table(spark, data_dir, "raw_events"))


def fit_heavy_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the degrees of freedom of each actor's heavy-tailed ``v4`` steps."""
    return likelihood.heavy_tail_fit(read_table(spark, data_dir, "raw_events"))


def fit_sine_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the period and amplitude of each producer's ``v1``."""
    return regression.fit_sine(read_table(spark, data_dir, "raw_events"))


def fit_step_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model that separates specs sharing an actor label by their ``v6`` drift."""
    return mixture.step_mixture(read_table(spark, data_dir, "raw_events"))


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each actor's hourly event volume for the next day, to set load test rates."""
    return regression.forecast_volume(read_table(spark, data_dir, "raw_events"))


def infer_producer_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a spec from each producer's raw events. The generators can run these specs unmodified."""
    return spec_inference.infer_specs(read_table(spark, data_dir, "raw_events"))


def cluster_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group producers into eight clusters by behaviour, each of which a single spec could simulate."""
    return clustering.cluster(
        clustering.walk_features(read_table(spark, data_dir, "raw_events"))
    )


def classify_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the actor of every message, and log the accuracy on a 20% holdout of the labelled messages."""
    split = (
        when(col("actor").isNull(), "unlabelled")
        .when(col("message_id") % 5 == 0, "test")
        .otherwise("train")
    )
    examples = materialize(
        build_examples(read_table(spark, data_dir, "raw_events")), "examples"
    )
    model = ActorClassifier.train(
        examples.filter(split == "train"), create_scratch_folder(spark, "classifier")
    )
    predictions = materialize(model.predict(examples), "predictions")
    log.info(
        "actor classifier accuracy on held-out messages: %s",
        model.evaluate(predictions.filter(split == "test")),
    )
    return predictions.select(
        "message_id", split.alias("role"), "actor", "predicted_actor"
    )
