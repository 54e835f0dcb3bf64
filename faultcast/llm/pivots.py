"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors rank a set of reference points, the *pivots*, in almost the same order. Each vector
is represented by its nearest pivots in order and added to the posting lists of the first few.
Vectors in a list that share enough pivots are candidate pairs, which are verified by cosine
similarity (Amato and Savino, 2008; Tellez, Chávez and Navarro, 2011).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm import links
from faultcast.llm.arrays import (
    Batches,
    column_to_numpy,
    lists_to_matrix,
    matrix_to_lists,
    rebatch_by_group,
)
from faultcast.llm.frames import bounded_sample
from faultcast.llm.links import Pairs, summarise_links, get_tile_bounds
from faultcast.operators.relational import prepare_lookup_table
from faultcast.sources.workspace import materialize

_POSTING_LIST_KEYS = ["label", "dimensions", "pivot"]
_TILE_KEYS = (*_POSTING_LIST_KEYS, *links.TILE_KEYS)
# Element limits for the broadcast pivot matrix (64 MB) and for one vector-pivot matrix product.
_MAX_PIVOT_ELEMENTS = 1 << 24
_MAX_PRODUCT_ELEMENTS = 1 << 21
# Minimum angle between pivots, as a multiple of the threshold angle. Noise would dominate the
# ranking of closer pivots.
_PIVOT_SEPARATION = 3


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Each vector is represented by its ``described`` nearest pivots and indexed under the first
    ``posted`` of them. Candidates share a posting list and at least ``min_shared`` pivots. For
    ``n`` vectors, pivots are selected from a sample of ``4 * sqrt(n)``, capped at ``max_pivots``.
    """

    described: int = 12
    posted: int = 5
    min_shared: int = 3
    max_pivots: int = 32_768
    vectors_per_block: int = 512


def cluster_near_duplicate_vectors(
    embeddings: DataFrame, *, threshold: float = 0.98, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return one row per ``vec_id``, with ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if they share a ``label`` and the double-precision cosine similarity of
    their ``embedding`` is at least ``threshold``. ``component_id`` is the lowest id in the
    connected component, and ``kept`` flags that vector. There are no false positives, but the
    index may miss a few links.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite component. Vectors of different dimensions are not compared. Rows with a null id are
    dropped, and rows with the same id count as one vector. Other columns are ignored, and empty
    input produces empty output. Identical vectors are indexed once, and long posting lists are
    compared in tiles.
    """
    members, nodes = links.deduplicate_by_fingerprint(_add_fingerprints(embeddings))
    nodes = materialize(nodes.filter("embedding is not null"))
    max_cosine = math.cos(min(_PIVOT_SEPARATION * math.acos(threshold), math.pi))
    pivots = embeddings.sparkSession.sparkContext.broadcast(
        _select_pivots(nodes, index, max_cosine)
    )

    def add_permutations(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _add_nearest_pivots(batch, pivots.value, index.described)

    def verify_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEYS):
            yield summarise_links(batch, _find_similar_pairs(batch, index, threshold))

    schema = nodes.withColumn("permutation", F.lit(None).cast("array<int>")).schema
    indexed_nodes = materialize(nodes.mapInArrow(add_permutations, schema))
    postings = indexed_nodes.withColumn(
        "pivot", F.explode(F.slice("permutation", 1, index.posted))
    )
    num_blocks = F.ceil(F.count("*") / index.vectors_per_block).alias("blocks")
    long_lists = prepare_lookup_table(
        postings.groupBy(*_POSTING_LIST_KEYS).agg(num_blocks).filter("blocks > 1")
    )
    tiles = links.assign_tiles(
        postings.join(long_lists, _POSTING_LIST_KEYS, "left").fillna({"blocks": 1})
    )
    link_summaries = links.repartition_by_tile(tiles, _TILE_KEYS).mapInArrow(
        verify_candidates, links.LINK_SUMMARY_SCHEMA
    )
    clusters = links.assign_duplicate_clusters(members, link_summaries)
    return clusters.withColumnsRenamed({"id": "vec_id", "class_id": "component_id"})


def _add_fingerprints(embeddings: DataFrame) -> DataFrame:
    """Fingerprint rows by label and vector; invalid rows get a per-id hash and a null vector."""
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
        & F.exists("embedding", lambda x: x != 0)
    )
    cleaned = embeddings.filter("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("id"),
        "label",
        F.when(is_valid, F.col("embedding")).alias("embedding"),
    )
    hash_columns = [
        "label",
        "embedding",
        F.when(F.col("embedding").isNull(), F.col("id")),
    ]
    hashes = [F.xxhash64(F.lit(seed), *hash_columns) for seed in (1, 2)]
    return cleaned.withColumns(
        {"dimensions": F.size("embedding"), "fingerprint": F.struct(*hashes)}
    )


def _select_pivots(
    nodes: DataFrame, index: PivotIndex, max_cosine: float
) -> np.ndarray:
    """Greedily pick well-separated unit vectors from a bounded sample, zero-padding short ones."""
    num_nodes, max_dim = nodes.agg(
        F.count("*"), F.coalesce(F.max("dimensions"), F.lit(1))
    ).first()
    limit = min(
        4 * math.isqrt(num_nodes),
        index.max_pivots,
        max(1, _MAX_PIVOT_ELEMENTS // max_dim),
    )
    sample = bounded_sample(nodes.select("node", "embedding"), limit, "node").toArrow()[
        "embedding"
    ]
    pivots = np.zeros((len(sample), max_dim), np.float32)
    num_pivots = 0
    for vector in sample:
        unit_vector = _l2_normalize(vector.values.to_numpy()[None])[0]
        if not (
            pivots[:num_pivots, : len(unit_vector)] @ unit_vector > max_cosine
        ).any():
            pivots[num_pivots, : len(unit_vector)] = unit_vector
            num_pivots += 1
    return pivots[:num_pivots]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _add_nearest_pivots(
    batch: pa.RecordBatch, pivots: np.ndarray, top_k: int
) -> Iterator[pa.RecordBatch]:
    """Add a ``permutation`` column with each vector's ``top_k`` nearest pivots, nearest first."""
    top_k = min(top_k, len(pivots))
    chunk_size = _MAX_PRODUCT_ELEMENTS // len(pivots)
    dimensions = column_to_numpy(batch, "dimensions")
    for dim in np.unique(dimensions):
        dim_batch = batch.filter(dimensions == dim)
        for start in range(0, dim_batch.num_rows, chunk_size):
            chunk = dim_batch[start : start + chunk_size]
            distances = -(
                _l2_normalize(lists_to_matrix(chunk["embedding"])) @ pivots[:, :dim].T
            )
            nearest = np.argpartition(distances, top_k - 1, axis=1)[:, :top_k]
            order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
            permutations = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
            yield chunk.append_column("permutation", matrix_to_lists(permutations))


def _find_similar_pairs(
    batch: pa.RecordBatch, index: PivotIndex, threshold: float
) -> Iterator[Pairs]:
    """Yield the row indices of each tile's candidate pairs that meet the similarity threshold."""
    nodes = column_to_numpy(batch, "node")
    pivots = column_to_numpy(batch, "pivot")
    permutations = lists_to_matrix(batch["permutation"])
    embeddings = batch["embedding"]
    min_shared = min(index.min_shared, permutations.shape[1])
    prefixes = permutations[:, : index.posted]
    for start, first_end, second_start, end in zip(*get_tile_bounds(batch, _TILE_KEYS)):
        first = slice(start, first_end)
        second = slice(second_start, end)
        a, b = np.nonzero(
            _count_shared_pivots(permutations[first], permutations[second])
            >= min_shared
        )
        a, b = a + start, b + second_start
        a, b = a[a < b], b[a < b]

        # Count each pair only once, in the shared posting list that its lower node ranks first.
        lower, higher = np.where(nodes[a] < nodes[b], [a, b], [b, a])
        is_shared = (prefixes[lower, :, None] == prefixes[higher, None, :]).any(axis=2)
        is_first_shared = prefixes[lower, is_shared.argmax(axis=1)] == pivots[start]
        if is_first_shared.any():
            a, b = a[is_first_shared], b[is_first_shared]
            is_similar = _cosine_similarities(embeddings, a, b) >= threshold
            yield a[is_similar], b[is_similar]


def _count_shared_pivots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each row of ``first`` and each row of ``second``."""
    unique_pivots, pivot_indices = np.unique(
        np.concatenate([first, second]).ravel(), return_inverse=True
    )
    pivot_indices = pivot_indices.reshape(-1, first.shape[1])
    incidence = np.zeros((len(unique_pivots), len(second)), np.uint8)
    incidence[pivot_indices[len(first) :], np.arange(len(second))[:, None]] = 1
    return incidence[pivot_indices[: len(first)]].sum(axis=1, dtype=np.uint16)


def _cosine_similarities(
    embeddings: pa.Array, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute each pair's cosine similarity with one matrix product over the distinct rows."""
    (rows_a, inverse_a), (rows_b, inverse_b) = (
        np.unique(side, return_inverse=True) for side in (a, b)
    )
    x, y = (
        _rescale_vectors(lists_to_matrix(embeddings.take(rows)))
        for rows in (rows_a, rows_b)
    )
    sq_norms_x, sq_norms_y = (np.einsum("ij,ij->i", side, side) for side in (x, y))
    return (x @ y.T)[inverse_a, inverse_b] / np.sqrt(
        sq_norms_x[inverse_a] * sq_norms_y[inverse_b]
    )
