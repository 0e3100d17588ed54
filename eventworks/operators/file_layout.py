"""Derive the expected windows and output files from producer options, and audit the published files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    sequence,
    sha2,
    size,
    unhex,
    unix_seconds,
    when,
)

from eventworks.functions import file_names, times
from eventworks.operators.joins import lookup_join
from eventworks.operators.shaping import evaluate_once, replicate_rows


def _option(name: str, default: object) -> Column:
    return coalesce(name, lit(default))


def _naming_options() -> dict[str, Column]:
    return {
        "shards": _option("num_shards", file_names.DEFAULT_SHARDS),
        "prefix": _option("filename_prefix", file_names.DEFAULT_PREFIX),
        "suffix": _option("filename_suffix", file_names.DEFAULT_SUFFIX),
        "template": _option("shard_template", file_names.DEFAULT_TEMPLATE),
    }


def _window_micros() -> Column:
    return times.duration_micros(_option("window_duration", file_names.DEFAULT_WINDOW))


def option_error() -> Column:
    """Return the validation error for a producer's file options, or null if they are valid."""
    return when(_window_micros().isNull(), "bad_window_duration").when(
        col("num_shards") < 1, "bad_num_shards"
    )


def launch_error() -> Column:
    """Return the error preventing a producer's file job from starting, or null. Stricter than manifest validation."""
    layout_error = file_names.layout_error(
        col("output_directory"), **_naming_options(), window_micros=_window_micros()
    )
    return coalesce(when(col("qps") < 1, "bad_qps"), option_error(), layout_error)


def invalid_producers(producers: DataFrame) -> DataFrame:
    return producers.select("producer_id", option_error().alias("problem")).dropna()


def assign_tick_windows(ticks: DataFrame, producers: DataFrame) -> DataFrame:
    """Assign each tick a window of its producer's duration; null if the producer is unknown or the duration invalid."""
    durations = producers.select("producer_id", _window_micros().alias("window_micros"))
    windowed = lookup_join(ticks, durations, ["producer_id"], ["tick_id"], "left")
    start = times.window_start("tick_time", col("window_micros"))
    end = times.add_micros(start, col("window_micros"))
    return windowed.select(
        "tick_id", "producer_id", start.alias("window_start"), end.alias("window_end")
    )


def build_file_manifest(ticks: DataFrame, producers: DataFrame) -> DataFrame:
    """List the directory and file name of every shard in each non-empty window, for producers with valid options."""
    naming_cols = (option.alias(name) for name, option in _naming_options().items())
    options = producers.filter(option_error().isNull()).select(
        "producer_id", "output_directory", *naming_cols
    )
    windows = (
        assign_tick_windows(ticks, producers)
        .groupBy("producer_id", "window_start", "window_end")
        .agg(count("*").alias("window_ticks"))
    )
    labelled_windows = lookup_join(
        windows, options, ["producer_id"], ["window_start"]
    ).withColumns(
        {
            "directory": file_names.format_dated_folder(
                "output_directory", "window_end"
            ),
            "label": file_names.format_window_label("window_start", "window_end"),
        }
    )
    shard_name = file_names.render_template(
        col("template"), col("label"), lit(0), col("shard"), col("shards")
    )
    return replicate_rows(labelled_windows, col("shards"), "shard").select(
        "producer_id",
        "window_start",
        col("shard").cast("int").alias("shard"),
        "directory",
        concat("prefix", shard_name, "suffix").alias("file_name"),
        "window_ticks",
    )


def audit_shards(file_lines: DataFrame) -> DataFrame:
    """Report each published pane's missing shards, line count, and delay from window end to its last file closing."""
    files = file_lines.groupBy("file_path").agg(
        count("*").alias("lines"), F.max("modified_time").alias("closed")
    )
    pane_key = ["prefix", "window_start", "window_end", "pane", "shard_count"]
    panes = (
        evaluate_once(files, **file_names.parse_published_name("file_path"))
        .dropna(subset=pane_key)
        .groupBy(*pane_key)
        .agg(
            collect_set(when(col("shard") < col("shard_count"), col("shard"))).alias(
                "found"
            ),
            F.sum("lines").alias("lines"),
            F.max("closed").alias("closed"),
        )
    )
    expected_shards = F.slice(sequence(lit(0), "shard_count"), 1, col("shard_count"))
    return panes.select(
        *pane_key,
        size("found").alias("shards_found"),
        array_join(
            array_except(expected_shards, "found").cast("array<string>"), ","
        ).alias("missing_shards"),
        "lines",
        (unix_seconds("closed") - unix_seconds("window_end")).alias(
            "closed_after_seconds"
        ),
    )


def reconcile(file_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count the lines in each file that match zero, one or multiple messages on the topic.

    The join key is the SHA-256 of the text, so 32 bytes per row are shuffled instead of the full payload. Both sides
    are pre-aggregated, and lines that appear in many files are salted across several tasks.
    """

    def digest(text_col: str) -> Column:
        return unhex(sha2(text_col, 256)).alias("digest")

    line_counts = file_lines.groupBy("file_path", digest("line_text")).agg(
        count("*").alias("lines")
    )
    published = (
        deliveries.filter(col("payload").isNotNull())
        .groupBy(digest("payload"))
        .agg(
            (F.min("message_id") < F.max("message_id")).alias("several"),
            F.max("publish_time").alias("last_publish"),
        )
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    return (
        lookup_join(
            line_counts,
            published,
            ["digest"],
            ["file_path"],
            "left",
            like=file_lines.select(digest("line_text")),
        )
        .groupBy("file_path")
        .agg(
            F.sum("lines").alias("lines"),
            count_lines_if(col("several").isNull()).alias("missing"),
            count_lines_if(~col("several")).alias("sent_once"),
            count_lines_if(col("several")).alias("sent_more"),
            F.max("last_publish").alias("last_publish"),
        )
    )
