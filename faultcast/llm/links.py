"""Shared similarity-join helpers: exact deduplication, posting-list tiling and clustering.

Exact duplicates collapse into one weighted *node*. An operator assigns nodes to posting lists,
such as hash buckets, and compares them within *tiles* of bounded size. Each tile emits link counts
and a spanning forest instead of matched pairs, so a large near-duplicate cluster needs many
comparisons but produces few rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.arrays import (
    column_to_numpy,
    group_offsets,
    concat_ranges,
    slice_by_weight,
)
from faultcast.llm.frames import aggregate_by_key
from faultcast.operators.relational import explode_variants, union_all
from faultcast.sources.stores import read_with_schema_of
from faultcast.sources.workspace import materialize, shared_root

Pairs = tuple[np.ndarray, np.ndarray]

TILE_KEYS = ("first_block", "second_block")
LINK_SUMMARY_SCHEMA = "node long, links long, root long"

_PAIRS_PER_BATCH = 100_000


def deduplicate_by_fingerprint(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate items by ``fingerprint``, keeping the lowest ``id`` as the representative node.

    Returns the members (``id``, ``node``, ``copies``) and the nodes (``node``, ``copies`` and the
    other columns of ``items``). For duplicate ids, the lowest fingerprint is used.
    """
    fingerprints = items.groupBy("id").agg(F.min("fingerprint").alias("fingerprint"))
    groups = aggregate_by_key(
        fingerprints,
        "fingerprint",
        F.min("id").alias("node"),
        F.count("*").alias("copies"),
    )
    members = materialize(fingerprints.join(groups, "fingerprint"))
    join_keys = ["id", "fingerprint"]
    nodes = items.join(members.filter(F.col("id") == F.col("node")), join_keys)
    return members.drop("fingerprint"), nodes.dropDuplicates(join_keys).drop(*join_keys)


def assign_tiles(postings: DataFrame) -> DataFrame:
    """Hash each posting list's nodes into ``blocks`` blocks and create one tile per block pair.

    Each pair of nodes in a list is compared in exactly one tile. ``second`` flags the rows in the
    tile's second block.
    """
    node_block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other_block = F.col("other_block")
    return (
        postings.withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .withColumns(
            dict(
                zip(
                    TILE_KEYS,
                    [
                        F.least(node_block, other_block),
                        F.greatest(node_block, other_block),
                    ],
                )
            )
        )
        .withColumn("second", node_block > other_block)
        .drop("blocks", "other_block")
    )


def repartition_by_tile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by tile and sort each partition in the order ``get_tile_bounds`` expects."""
    return df.repartition(*keys).sortWithinPartitions(*keys, "second", "node")


def get_tile_bounds(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return the start and end row offsets of each tile's first block, then of its second.

    The two ranges are identical when a block is paired with itself.
    """
    offsets = group_offsets(batch, keys)
    starts, ends = offsets[:-1], offsets[1:]
    first_ends = ends - np.add.reduceat(
        column_to_numpy(batch, "second"), starts, dtype=np.int64
    )
    is_diagonal = (
        column_to_numpy(batch, TILE_KEYS[0])[starts]
        == column_to_numpy(batch, TILE_KEYS[1])[starts]
    )
    return starts, first_ends, np.where(is_diagonal, starts, first_ends), ends


def iter_tile_pairs(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[Pairs]:
    """Yield the row indices of each tile's candidate pairs, in chunks of bounded size."""
    starts, first_ends, second_starts, ends = get_tile_bounds(batch, keys)
    rows = np.arange(batch.num_rows)
    tile_ids = np.repeat(np.arange(len(starts)), ends - starts)
    candidate_starts = np.maximum(rows + 1, second_starts[tile_ids])
    counts = np.where(rows < first_ends[tile_ids], ends[tile_ids] - candidate_starts, 0)
    for chunk in slice_by_weight(counts, _PAIRS_PER_BATCH):
        yield np.repeat(rows[chunk], counts[chunk]), concat_ranges(
            candidate_starts[chunk], counts[chunk]
        )


def summarise_links(
    batch: pa.RecordBatch, linked_pairs: Iterable[Pairs]
) -> pa.RecordBatch:
    """Reduce linked pairs to ``LINK_SUMMARY_SCHEMA`` rows.

    Each linked node gets its count of linked items and, as ``root``, the lowest node connected to
    it within the batch.
    """
    nodes, node_indices = np.unique(column_to_numpy(batch, "node"), return_inverse=True)
    copies = column_to_numpy(batch, "copies")
    link_counts = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for a, b in linked_pairs:
        np.add.at(link_counts, node_indices[a], copies[b])
        np.add.at(link_counts, node_indices[b], copies[a])
        a = root[node_indices[a]]
        b = root[node_indices[b]]
        while (a != b).any():
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
            a, b = root[a], root[b]
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes[root]}
    ).filter(link_counts > 0)


def assign_duplicate_clusters(
    members: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Return ``n_links``, ``class_id`` and ``kept`` for each ``id``.

    ``class_id`` is the lowest id in the connected component, and ``kept`` flags that item.
    """
    link_summaries = materialize(link_summaries)
    roots = find_component_roots(
        link_summaries.select("node", "root").filter("node != root")
    )
    aggregations = F.sum("links").alias("links"), F.min("root").alias("root")
    linked_nodes = aggregate_by_key(
        union_all([link_summaries, roots]), "node", *aggregations
    )
    class_id = F.coalesce("root", "node")
    return members.join(linked_nodes, "node", "left").select(
        "id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        class_id.alias("class_id"),
        (F.col("id") == class_id).alias("kept"),
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to the lowest node in its connected component.

    Input edges must point from ``node`` to a lower ``root``. Large-star and small-star steps
    alternate (Kiveris et al., 2014). Each is a partial aggregate and a join, so no task holds a
    node's adjacency list, and path lengths shrink geometrically.
    """
    # Unlike checkpoints, Parquet tables have accurate size statistics. Estimated sizes would be
    # squared by every step.
    with shared_root(edges.sparkSession).scratch_child("components") as scratch:
        for step in count():
            step_path = (scratch / str(step)).path
            edges.distinct().write.parquet(step_path)
            edges = read_with_schema_of(edges, step_path)
            if _is_star_forest(edges):
                return materialize(edges)
            edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "node", F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(source_node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = [
        {"end": F.col(column), "points": column == "node"}
        for column in ("node", "root")
    ]
    violates_star = F.bool_or("points") & (F.count("*") > 1)
    by_endpoint = (
        edges.select(explode_variants(endpoints))
        .groupBy("end")
        .agg(violates_star.alias("tangled"))
    )
    return by_endpoint.filter("tangled").count() == 0
