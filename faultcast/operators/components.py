"""Connected components across many independent graphs with highly skewed sizes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.operators.relational import explode_variants
from faultcast.sources.workspace import materialize

_EDGES_PER_SHARD = 50_000


def connected_components(
    edges: DataFrame,
    keys: Sequence[str],
    source: str,
    target: str,
    *,
    edges_per_task: int,
) -> DataFrame:
    """Add a ``component`` column to each edge, using one of the component's nodes as its ID.

    ``keys`` identify each graph. Keys and node IDs must be non-null integers. Graphs with up to
    ``edges_per_task`` edges are solved in memory, many per task. Larger graphs are first contracted
    to that size by iterative joins, each of which merges about a quarter of the nodes or more.
    """
    labelled = materialize(
        edges.withColumns({"_a": F.col(source), "_b": F.col(target)})
    )
    for seed in count():
        active_edges = (
            labelled.filter(F.col("_a") != F.col("_b"))
            .select(*keys, "_a", "_b")
            .distinct()
        )
        edge_counts = active_edges.groupBy(*keys).count()
        total_edges, max_edges = edge_counts.agg(F.sum("count"), F.max("count")).first()
        if (max_edges or 0) <= edges_per_task:
            break
        oversized = edge_counts.filter(F.col("count") > edges_per_task)
        merges = _contract_edges(
            active_edges.join(oversized, list(keys), "left_semi"), keys, seed
        )
        labelled = materialize(
            _relabel(_relabel(labelled, merges, keys, "_a"), merges, keys, "_b")
        )

    roots = _find_local_components(
        active_edges, keys, shards=math.ceil((total_edges or 1) / _EDGES_PER_SHARD)
    )
    return (
        _relabel(labelled, roots, keys, "_a")
        .withColumnRenamed("_a", "component")
        .drop("_b")
    )


def _contract_edges(edges: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Pick roots at random and map each other node to its smallest adjacent root, if any."""

    def is_root(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node) >= 0

    directions = [
        {"_node": F.col(a), "_root": F.col(b)} for a, b in (("_a", "_b"), ("_b", "_a"))
    ]
    return (
        edges.select(*keys, explode_variants(directions))
        .filter(~is_root("_node") & is_root("_root"))
        .groupBy(*keys, "_node")
        .agg(F.min("_root").alias("_root"))
    )


def _relabel(
    edges: DataFrame, roots: DataFrame, keys: Sequence[str], endpoint: str
) -> DataFrame:
    joined = edges.join(
        roots.withColumnRenamed("_node", endpoint), [*keys, endpoint], "left"
    )
    return joined.withColumn(endpoint, F.coalesce("_root", endpoint)).drop("_root")


def _find_local_components(
    edges: DataFrame, keys: Sequence[str], shards: int
) -> DataFrame:
    """Map each ``_node`` to its ``_root``, the smallest node ID in its component."""
    schema = edges.select(
        *keys, F.col("_a").alias("_node"), F.col("_b").alias("_root")
    ).schema
    names = schema.names

    # Closures are serialized by value, so executors do not need this package installed.
    def find_roots(shard: pa.Table) -> pa.Table:
        graph_keys = [shard[key].to_numpy() for key in keys]
        endpoints = [
            np.column_stack([*graph_keys, shard[name].to_numpy()])
            for name in ("_a", "_b")
        ]
        nodes, node_indices = np.unique(
            np.concatenate(endpoints), axis=0, return_inverse=True
        )
        a, b = node_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        types = shard.select([*keys, "_a", "_b"]).schema.types
        values = [*nodes.T, nodes[parent, -1]]
        return pa.table(
            [pa.array(column, dtype) for column, dtype in zip(values, types)], names
        )

    sharded = edges.withColumn("_shard", F.pmod(F.xxhash64(*keys), shards))
    return sharded.groupBy("_shard").applyInArrow(find_roots, schema)
