"""Tests for tiled pair generation and connected components."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from faultcast.llm import links
from faultcast.llm.arrays import column_to_numpy
from tests.llm.support import expected_components, collect_unique_rows


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    keys = ["bucket", *links.TILE_KEYS]
    postings = spark.range(300).select(
        F.col("id").alias("node"), F.lit(0).alias("bucket")
    )
    tiles = links.assign_tiles(postings.withColumn("blocks", F.lit(10)))
    assert tiles.groupBy(*keys).count().agg(F.max("count")).first()[0] < 100

    (batch,) = (
        tiles.orderBy(*keys, "second", "node").toArrow().combine_chunks().to_batches()
    )
    nodes = column_to_numpy(batch, "node")
    pairs = [
        sorted(p)
        for a, b in links.iter_tile_pairs(batch, keys)
        for p in zip(nodes[a], nodes[b])
    ]
    assert sorted(map(tuple, pairs)) == list(combinations(range(300), 2))


def test_component_root_is_min_node_for_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(300), 300)
    pairs = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 900))]
    edges = spark.createDataFrame(
        [(max(p), min(p)) for p in pairs], "node long, root long"
    )
    components = expected_components({node for pair in pairs for node in pair}, pairs)
    expected = {(node, root) for node, _, root, is_root in components if not is_root}
    assert collect_unique_rows(links.find_component_roots(edges)) == expected
