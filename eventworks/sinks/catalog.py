"""Catalog tables, addressed as ``catalog:totals`` or ``catalog:database.totals`` instead of by folder path."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from eventworks.storage import PathLike, SharedPath, create_scratch_folder, unique_name

SCHEME = "catalog:"


def parse_table_name(address: PathLike) -> str | None:
    """Return the quoted table identifier from a catalog address, or None if the address is a folder path."""
    if not str(address).startswith(SCHEME):
        return None
    parts = str(address).removeprefix(SCHEME).split(".")
    if not all(part.isidentifier() for part in parts):
        raise ValueError(
            f"a named table is given as {SCHEME}table or {SCHEME}database.table, not {address!r}"
        )
    return ".".join(f"`{part}`" for part in parts)


def resolve_table_location(spark: SparkSession, address: PathLike) -> SharedPath:
    """Return a table's storage location, even before it is created. A catalog table must be unpartitioned Parquet."""
    table_name = parse_table_name(address)
    if table_name is None:
        return SharedPath(spark, address)
    if not spark.catalog.tableExists(table_name):
        database, _, table = table_name.replace("`", "").lower().rpartition(".")
        database_info = spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        )
        return SharedPath(spark, database_info.locationUri) / table
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table_name} AS JSON").first()[0]
    )
    if metadata.get("provider", "").lower() != "parquet" or {
        "partition_columns",
        "num_buckets",
    } & set(metadata):
        raise ValueError(
            f"{table_name} is not a Parquet table without partitions and buckets"
        )
    return SharedPath(spark, metadata["location"])


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create a database in scratch space and return its name. Its table data is kept until the application ends."""
    name = f"eventworks_{label}_{unique_name()}"
    location = (
        create_scratch_folder(spark, label)
        .uri.replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
