"""Connected components: union-find within a task, and iterative hooking and pointer jumping across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from eventworks.llm.frames import materialize_and_release_shuffles
from eventworks.operators.joins import lookup_join


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair of indices in place. ``roots`` maps each index to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes are omitted from the result. In each iteration, a node takes its smallest neighbour as its parent, links
    its other smaller neighbours to that parent (hooking), and then points to its grandparent (pointer jumping). Path
    lengths halve in every iteration, the edge count never grows, and joins are salted for high-degree nodes.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges = materialize_and_release_shuffles(
        edges.filter("node != root").distinct(), "links"
    )
    while True:
        parents = materialize_and_release_shuffles(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        hooked_edges = lookup_join(edges, parents, ["node"], spread_by=["root"]).filter(
            "root != parent"
        )
        with_grandparents = lookup_join(
            parents,
            parents.toDF("parent", "grandparent"),
            ["parent"],
            spread_by=["node"],
            how="left",
        )
        next_edges = hooked_edges.selectExpr(
            "root AS node", "parent AS root", "true AS changed"
        ).union(
            with_grandparents.selectExpr(
                "node", "coalesce(grandparent, parent)", "grandparent IS NOT NULL"
            )
        )
        edges = materialize_and_release_shuffles(
            next_edges.groupBy("node", "root").agg(F.max("changed").alias("changed")),
            "links",
        )
        if edges.filter("changed").isEmpty():
            return edges.drop("changed")
