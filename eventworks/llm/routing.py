"""Shuffle small records into any number of buckets while packing many records into each Spark row.

When a task partitions a batch into more buckets than it has records, it emits one Spark row per record, and the row
overhead far exceeds the payload. For large bucket counts, the shuffle therefore runs in two stages and repacks records
in intermediate buckets (hubs). There are about as many hubs as buckets per hub, which limits each stage's fan-out to
about the square root of the bucket count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from eventworks.llm.arrays import RecordPacker

MAX_DIRECT_BUCKETS = 1 << 16
# Spark tracks a shuffle block per map/reduce task pair. Above this limit, each task processes more groups sequentially.
MAX_TASKS = 1 << 17

# A record's lane is the index of its destination bucket within its hub.
LANE_PACKER = RecordPacker(lane="u2")


class BucketShuffle:
    """Shuffles packed records into ``buckets`` groups. Tasks yield the output of `send`, and `deliver` groups it."""

    def __init__(self, packer: RecordPacker, buckets: int, tasks: int):
        self._parcels = packer
        self._buckets = buckets
        self._tasks = min(tasks, MAX_TASKS)
        self._lanes = math.isqrt(buckets) if buckets > MAX_DIRECT_BUCKETS else 1
        self.schema = (
            packer.schema if self._lanes == 1 else f"{packer.schema}, lane binary"
        )

    def send(self, records: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """Pack records into rows of ``schema``, assigning equal unsigned ``hashes`` to the same bucket."""
        if self._lanes == 1:
            return self._parcels.pack(records, hashes % self._buckets)
        hub_ids, lane_ids = np.divmod(hashes % self._buckets, self._lanes)
        packed_lanes = LANE_PACKER.pack(lane_ids.astype(LANE_PACKER.dtype), hub_ids)
        return self._parcels.pack(records, hub_ids).append_column(
            "lane", packed_lanes["lane"]
        )

    def deliver(self, packed: DataFrame) -> GroupedData:
        """Group packed rows by bucket. All records a bucket receives from a task come from a single task attempt."""

        def repack_by_bucket(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            bucket_ids = key[0].as_py() * self._lanes + LANE_PACKER.unpack(table)[
                "lane"
            ].astype(np.int64)
            return pa.Table.from_batches(
                [self._parcels.pack(self._parcels.unpack(table), bucket_ids)]
            )

        if self._lanes > 1:
            # Salt each hub by source partition to split it into groups of about one bucket's size.
            salted = packed.withColumn("senders", spark_partition_id() % self._lanes)
            packed = self._grouped(salted, "bucket", "senders").applyInArrow(
                repack_by_bucket, self._parcels.schema
            )
        return self._grouped(packed, "bucket")

    def _grouped(self, packed: DataFrame, *keys: str) -> GroupedData:
        return packed.repartition(self._tasks, *keys).groupBy(*keys)
