"""Tests for the pivot index against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np

from faultcast.llm import jobs
from faultcast.llm.frames import read_table
from faultcast.llm.pivots import PivotIndex, cluster_near_duplicate_vectors
from tests.llm.support import (
    expected_components,
    collect_unique_rows,
    add_conflicting_columns,
)


def table(spark, rows, element_type="float"):
    schema = f"vec_id long, embedding array<{element_type}>, label int"
    return add_conflicting_columns(spark.createDataFrame(rows, schema))


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
    )
    return expected_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())


def rotate_vectors(vectors, cosine, rng):
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * noise


def random_unit_vectors(count, rng):
    vectors = rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_sample_corpus(spark, corpus_dir):
    rows = read_table(spark, corpus_dir, "embeddings").collect()
    assert collect_unique_rows(
        jobs.embedding_near_copies(spark, corpus_dir)
    ) == brute_force(rows)


def test_recall_of_pairs_just_above_the_threshold(spark):
    rng = np.random.default_rng(1)
    base = random_unit_vectors(2000, rng)
    vectors = np.vstack(
        [base, rotate_vectors(base, 0.9801, rng), rotate_vectors(base, 0.9799, rng)]
    )
    result_df = cluster_near_duplicate_vectors(
        table(spark, [(n, v, 0) for n, v in enumerate(vectors.tolist())])
    )
    matched_rows = [row for row in result_df.collect() if row.n_links]
    assert all(
        row.vec_id < 4000 and row.component_id == row.vec_id % 2000
        for row in matched_rows
    )
    assert len(matched_rows) / 4000 >= 0.99


def test_skewed_cluster_split_across_tiles_matches_brute_force(spark, small_batches):
    rng = np.random.default_rng(2)
    cluster = rotate_vectors(
        np.repeat(random_unit_vectors(1, rng), 150, axis=0), 0.99, rng
    )
    vectors = np.vstack(
        [cluster, cluster[:20], cluster[:20], random_unit_vectors(350, rng)]
    )
    rows = [
        (n, v, int(n % 10 == 0))
        for n, v in enumerate(vectors.astype(np.float32).tolist())
    ]
    result_df = cluster_near_duplicate_vectors(
        table(spark, rows), index=PivotIndex(vectors_per_block=40)
    )
    assert collect_unique_rows(result_df) == brute_force(rows)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *((100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        *((vec_id, [1.0, 2.0], None) for vec_id in (20, 21)),
        *((vec_id, [1.0, 2.0], 1) for vec_id in (None, 1, 1)),
        (2, [1e300, 2e300], 1),
        (3, [1e-300, 2e-300], 1),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
        (24, [-1.0, -2.0], 1),
    ]
    expected = expected_components(
        {row[0] for row in rows} - {None}, [(1, 2), (1, 3), (2, 3)]
    )
    assert (
        collect_unique_rows(
            cluster_near_duplicate_vectors(table(spark, rows, "double"))
        )
        == expected
    )


def test_empty_input(spark):
    assert cluster_near_duplicate_vectors(table(spark, [])).collect() == []
