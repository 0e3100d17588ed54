"""File names and date-partitioned folders for windowed, sharded output.

In a folder template, every ``YYYY``, ``MM``, ``DD`` and ``HH`` is substituted from the window's *end* time. A file
is named prefix + shard template + suffix. In the shard template, ``W`` is the window, ``P`` is the pane, and a run of
``S`` or ``N`` is the shard index or shard count, zero-padded to the length of the run.

`FileLayout` builds the paths for one job. The column functions do the same for options that vary by row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import takewhile

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    transform,
    when,
)

from eventworks.functions import times
from eventworks.functions.columns import ColumnOrName, as_column, zero_pad

# Default file naming options.
DEFAULT_WINDOW = "5m"
DEFAULT_SHARDS = 1
DEFAULT_PREFIX = "output"
DEFAULT_SUFFIX = ""
DEFAULT_TEMPLATE = "W-P-SS-of-NN"

# Folder tokens in substitution order, mapped to their offsets in a timestamp like 20240205T105000Z.
DATE_TOKENS = {"YYYY": 0, "MM": 4, "DD": 6, "HH": 9}
TEMPLATE_TOKEN = "S+|N+|W|P|[^SNWP]+"
# Maximum time span of one folder whose template contains this token and all coarser ones.
MAX_TOKEN_PERIODS = {
    "YYYY": 366 * times.DAY,
    "MM": 31 * times.DAY,
    "DD": times.DAY,
    "HH": times.HOUR,
}
# Spark cannot read a relative path with a colon, an empty file name, or a segment that starts with . or _.
UNREADABLE_PATH_PATTERN = r":|(?:^|/)[._]|(?:^|/)$"

_TIMESTAMP_PATTERN = r"(\d{8}T\d{6}Z)"
PUBLISHED_NAME_PATTERN = rf"(?s)\A(.*?){_TIMESTAMP_PATTERN}-{_TIMESTAMP_PATTERN}-pane-(\d+)-(\d+)-of-(\d+)\.json\z"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class FileLayout:
    """Windowing, sharding and naming options for a job's output files.

    Paths are guaranteed to be unique. The window is appended to a template without ``W`` unless each window already
    has its own folder, and panes after the first are included in the name even if the template has no ``P``.
    """

    folders: str = ""
    prefix: str = DEFAULT_PREFIX
    suffix: str = DEFAULT_SUFFIX
    template: str = DEFAULT_TEMPLATE
    shards: int = DEFAULT_SHARDS
    window: str = DEFAULT_WINDOW

    def __post_init__(self) -> None:
        times.parse_duration(self.window)
        if self.shards < 1:
            raise ValueError(f"the shard count must be at least 1, not {self.shards}")
        if self.shards > 1 and "S" not in self.template:
            raise ValueError("the shard template needs an S to tell shards apart")
        path = self.relative_path(0, 0, 0)
        if re.search(UNREADABLE_PATH_PATTERN, path):
            raise ValueError(
                f"Spark could not read {path!r}: names hold no colon and start with neither . nor _"
            )

    @property
    def window_micros(self) -> int:
        return times.parse_duration(self.window)

    def relative_path(self, window_index: int, pane: int, shard: int) -> str:
        start, end = (
            f"{_EPOCH + timedelta(microseconds=index * self.window_micros):%Y%m%dT%H%M%SZ}".zfill(
                16
            )
            for index in (window_index, window_index + 1)
        )
        folder = self.folders.strip("/")
        for token, offset in DATE_TOKENS.items():
            folder = folder.replace(token, end[offset : offset + len(token)])
        token_values = {
            "W": f"{start}-{end}",
            "P": f"pane-{pane}",
            "S": str(shard),
            "N": str(self.shards),
        }
        template = (
            self.template
            if "W" in self.template or self._has_folder_per_window()
            else f"{self.template}-W"
        )
        tokens = re.findall(
            TEMPLATE_TOKEN,
            template if pane == 0 or "P" in template else f"{template}-P",
        )
        rendered = "".join(
            token_values.get(token[0], token).zfill(len(token)) for token in tokens
        )
        return f"{folder}/{self.prefix}{rendered}{self.suffix}".lstrip("/")

    def _has_folder_per_window(self) -> bool:
        present_tokens = takewhile(lambda token: token in self.folders, DATE_TOKENS)
        return any(
            self.window_micros >= MAX_TOKEN_PERIODS[token] for token in present_tokens
        )


def layout_error(
    directory: Column,
    prefix: Column,
    suffix: Column,
    template: Column,
    shards: Column,
    window_micros: Column,
) -> Column:
    """Return an error code if `FileLayout` would reject these options, or null. Assumes valid shards and window."""
    folders = regexp_extract(directory, rf"(?s)[^/]*(?:{'|'.join(DATE_TOKENS)}).*", 0)
    has_all_tokens = lit(True)
    identifies_window = template.contains("W")
    for token, period in MAX_TOKEN_PERIODS.items():
        has_all_tokens &= folders.contains(token)
        identifies_window |= has_all_tokens & (window_micros >= period)
    file_name = concat(
        prefix, template, when(identifies_window, "").otherwise("-W"), suffix
    )
    return when((shards > 1) & ~template.contains("S"), "bad_shard_template").when(
        concat_ws("/", folders, file_name).rlike(UNREADABLE_PATH_PATTERN),
        "unreadable_file_name",
    )


def split_dated_folder(directory: str) -> tuple[str, str]:
    """Split ``out/YYYY/MM`` into the fixed root ``out`` and the folder template ``YYYY/MM``."""
    parts = directory.rstrip("/").split("/")
    date_indices = (
        index
        for index, part in enumerate(parts)
        if any(token in part for token in DATE_TOKENS)
    )
    split_index = next(date_indices, len(parts))
    root = "/".join(parts[:split_index]) or ("/" if directory.startswith("/") else ".")
    return root, "/".join(parts[split_index:])


def format_dated_folder(template: ColumnOrName, window_end: ColumnOrName) -> Column:
    folder = as_column(template)
    end = times.format_compact_timestamp(window_end)
    for token, offset in DATE_TOKENS.items():
        folder = replace(folder, lit(token), substring(end, offset + 1, len(token)))
    return folder


def format_window_label(window_start: ColumnOrName, window_end: ColumnOrName) -> Column:
    return concat(
        times.format_compact_timestamp(window_start),
        lit("-"),
        times.format_compact_timestamp(window_end),
    )


def render_template(
    template: Column, window_label: Column, pane: Column, shard: Column, shards: Column
) -> Column:
    def render_token(token: Column) -> Column:
        return (
            when(token == "W", window_label)
            .when(token == "P", concat(lit("pane-"), pane.cast("string")))
            .when(token.startswith("S"), zero_pad(shard, length(token)))
            .when(token.startswith("N"), zero_pad(shards, length(token)))
            .otherwise(token)
        )

    return array_join(
        transform(regexp_extract_all(template, lit(TEMPLATE_TOKEN), 0), render_token),
        "",
    )


def base_name(path: ColumnOrName) -> Column:
    return substring_index(path, "/", -1)


def parse_published_name(path: ColumnOrName) -> dict[str, Column]:
    """Parse a ``.json`` file name in the default template into columns. Timestamps are null if it does not match."""
    prefix, start, end, pane, shard, shards = (
        regexp_extract(base_name(path), PUBLISHED_NAME_PATTERN, group)
        for group in range(1, 7)
    )
    return {
        "prefix": prefix,
        "window_start": times.parse_compact_timestamp(start),
        "window_end": times.parse_compact_timestamp(end),
        "pane": pane.try_cast("int"),
        "shard": shard.try_cast("int"),
        "shard_count": shards.try_cast("int"),
    }
