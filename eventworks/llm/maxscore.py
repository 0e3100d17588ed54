"""Exact top-k inner product search, with MaxScore pruning over a sharded inverted index.

Each vector dimension is a term. A shard stores one posting list per term, along with its minimum and maximum weight,
which bound the term's contribution to any score. Embeddings have a weight for nearly every term, so each list is
stored as a dense row: traversal is vectorised, and probing is an array lookup.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from eventworks.functions.columns import ColumnOrName, finite
from eventworks.llm.arrays import RowSchema
from eventworks.llm.frames import materialize_and_release_shuffles
from eventworks.operators.shaping import task_slots

# Number of vector components per shard, and the maximum per query block.
SHARD_WEIGHTS = 1 << 20
# Candidates are scored in batches of increasing size; each batch raises the pruning threshold for the next.
FIRST_STRETCH, STRETCH_GROWTH = 1024, 20

HIT_SCHEMA = RowSchema(query_id=pa.int64(), vec_id=pa.int64(), score=pa.int64())


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)`` in double precision. Null and non-finite values become null."""
    return transform(vector, lambda value: floor(finite(value.cast("double")) * scale))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_weights: int = SHARD_WEIGHTS,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``. The score is the exact inner product, ties
    go to the smaller ``vec_id``, and a query's own id is excluded. Each query block is searched against every shard,
    and the per-shard results are merged.

    Rows with a null id, vector or component are dropped. Duplicate ids are resolved by keeping the greatest vector.
    Shorter vectors are zero-padded. Other columns are ignored, and empty input produces no rows. The search fails if
    the weights are so large that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize_and_release_shuffles(_clean_vectors(queries), "queries")
    candidates = materialize_and_release_shuffles(
        _clean_vectors(candidates), "candidates"
    )
    num_shards = _parts(candidates, shard_weights)
    num_blocks = max(
        _parts(queries, shard_weights), math.ceil(2 * task_slots(queries) / num_shards)
    )

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if query_block.num_rows and shard.num_rows:
            shard = shard.sort_by("vec_id")
            num_terms = max(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (query_block, shard)
            )
            query_matrix = _to_matrix(query_block["vector"], num_terms)
            index = ShardIndex(
                shard["vec_id"].to_numpy(),
                _to_matrix(shard["vector"], num_terms),
                query_matrix,
            )
            for query_id, query in zip(query_block["vec_id"].to_numpy(), query_matrix):
                ids, scores = index.best(query, k, skip_id=query_id)
                hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.Table.from_batches([HIT_SCHEMA.batch(np.hstack(hits))])

    query_blocks = _replicate_to_blocks(
        queries, "block", num_blocks, "shard", num_shards
    )
    shards = _replicate_to_blocks(candidates, "shard", num_shards, "block", num_blocks)
    hits = (
        query_blocks.groupBy("shard", "block")
        .cogroup(shards.groupBy("shard", "block"))
        .applyInArrow(search_shard, HIT_SCHEMA.schema)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class ShardIndex:
    """Inverted index over vectors with ascending ``ids``, using the fastest dtype that scores ``queries`` exactly."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray):
        score_bound = (
            np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
        ).max()
        if score_bound >= 2.0**62:
            raise OverflowError("inner products of these vectors might not fit 64 bits")
        self._ids = ids
        exact_dtype = (
            np.float32
            if score_bound < 2.0**23
            else np.float64 if score_bound < 2.0**52 else np.int64
        )
        self._postings = np.ascontiguousarray(vectors.T, exact_dtype)
        self._lowest, self._highest = self._postings.min(
            axis=1, initial=0
        ), self._postings.max(axis=1, initial=0)
        self.weights_read = 0

    def best(
        self, query: np.ndarray, k: int, skip_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, in descending score order.

        Terms are sorted by upper bound. The lowest, whose combined bounds cannot exceed the current k-th best score,
        are non-essential. Only essential posting lists are traversed. Non-essential lists are probed in descending
        bound order while a candidate's partial score plus the remaining bounds still exceeds the k-th best score.
        """
        terms = np.flatnonzero(query)
        weights = query[terms].astype(self._postings.dtype)
        upper_bounds = np.maximum(
            weights * self._lowest[terms], weights * self._highest[terms]
        )
        order = np.argsort(upper_bounds)
        terms = terms[order]
        weights = weights[order]
        cumulative_bounds = np.cumsum(upper_bounds[order])

        ids, scores = self._ids[:0], weights[:0]
        start, end = 0, FIRST_STRETCH
        while start < len(self._ids):
            # Later candidates have larger ids and lose ties, so they must exceed the threshold.
            threshold = scores[-1] if len(scores) == k else -np.inf
            num_non_essential = np.searchsorted(
                cumulative_bounds, threshold, side="right"
            )
            postings = self._postings[:, start:end]
            candidates = np.flatnonzero(self._ids[start:end] != skip_id)
            partial_scores = (
                weights[num_non_essential:] @ postings[terms[num_non_essential:]]
            )[candidates]
            self.weights_read += (len(terms) - num_non_essential) * postings.shape[1]
            for i in reversed(range(num_non_essential)):
                competitive = np.flatnonzero(
                    partial_scores > threshold - cumulative_bounds[i]
                )
                candidates = candidates[competitive]
                partial_scores = (
                    partial_scores[competitive]
                    + weights[i] * postings[terms[i]][candidates]
                )
                self.weights_read += len(candidates)
            above_threshold = partial_scores > threshold
            ids = np.append(ids, self._ids[start + candidates[above_threshold]])
            scores = np.append(scores, partial_scores[above_threshold])
            top_indices = np.argsort(-scores, kind="stable")[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            start, end = end, end * STRETCH_GROWTH
        return ids, scores.astype(np.int64)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_vectors = typed_vectors.filter(
        isnotnull("vec_id") & forall("vector", isnotnull)
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _parts(vectors: DataFrame, weights_per_partition: int) -> int:
    num_rows, num_terms = vectors.agg(count("*"), F.max(size("vector"))).first()
    return max(1, math.ceil(num_rows * (num_terms or 1) / weights_per_partition))


def _replicate_to_blocks(
    vectors: DataFrame, own: str, own_partitions: int, other: str, other_partitions: int
) -> DataFrame:
    """Hash each row to one ``own`` partition and replicate it across all ``other`` partitions."""
    return (
        vectors.withColumn(
            own, pmod(xxhash64("vec_id"), lit(own_partitions)).cast("int")
        )
        .withColumn(other, explode(sequence(lit(0), lit(other_partitions - 1))))
        .repartition(
            min(2 * own_partitions * other_partitions, 64 * task_slots(vectors)),
            "shard",
            "block",
        )
    )


def _to_matrix(vectors: pa.ChunkedArray, num_terms: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_terms), np.int64)
    matrix[np.arange(num_terms) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
