"""Test that records are routed to the correct buckets, either directly or through intermediate hubs."""

import numpy as np
import pyarrow as pa
import pytest

from eventworks.llm import routing
from eventworks.llm.arrays import RecordPacker, hash_rows
from tests.support import assert_same_rows

NUMBERS = RecordPacker(number="i8")


@pytest.mark.parametrize("max_direct", [53, 52], ids=["direct", "by hubs"])
def test_routes_each_record_to_its_bucket_exactly_once(spark, monkeypatch, max_direct):
    monkeypatch.setattr(routing, "MAX_DIRECT_BUCKETS", max_direct)
    shuffle = routing.BucketShuffle(NUMBERS, buckets=53, tasks=3)

    def pack_batches(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            yield shuffle.send(numbers.view(NUMBERS.dtype), numbers.view(np.uint64))

    def unpack_with_bucket_min(blocks):
        numbers = NUMBERS.unpack(blocks)["number"]
        return pa.table(
            {"number": numbers, "smallest": np.full(len(numbers), numbers.min())}
        )

    packed_df = spark.range(2_000, numPartitions=9).mapInArrow(
        pack_batches, shuffle.schema
    )
    routed_df = shuffle.deliver(packed_df).applyInArrow(
        unpack_with_bucket_min, "number long, smallest long"
    )
    assert_same_rows(routed_df, [(number, number % 53) for number in range(2_000)])


def test_records_stay_batched_with_fifty_million_buckets():
    numbers = np.arange(1 << 19)
    blocks = routing.BucketShuffle(NUMBERS, buckets=50_000_000, tasks=1).send(
        numbers.view(NUMBERS.dtype), hash_rows(numbers)
    )
    assert len(numbers) / blocks.num_rows > 70
