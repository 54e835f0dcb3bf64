"""Near-duplicate detection: a Jaccard join on word shingles with Bayesian candidate pruning.

MinHash LSH bands generate candidate pairs. Their MinHash values are then compared in rounds, and a
pair is pruned as soon as its posterior probability of reaching the threshold falls below a
tolerance (BayesLSH-Lite; Satuluri and Parthasarathy, 2012). Texts are fetched only for the
remaining pairs, to compute their exact similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm import links
from faultcast.llm.arrays import (
    Batches,
    RaggedArray,
    column_to_numpy,
    lists_to_matrix,
    hash_integers,
    run_start_mask,
    rebatch_by_text_bytes,
    matrix_to_lists,
    rebatch_by_group,
)
from faultcast.llm.frames import aggregate_by_key, select_id_and_text
from faultcast.llm.links import Pairs, summarise_links, iter_tile_pairs
from faultcast.llm.words import shingle_sets
from faultcast.operators.relational import prepare_lookup_table
from faultcast.sources.workspace import materialize

_TILE_KEYS = ("band", "bucket", *links.TILE_KEYS)
_SIGNATURE_SCHEMA = "id long, text_hash long, fingerprint binary, size long, buckets array<long>, sketch binary"
_SKETCH_VALUES_PER_ROUND = 32
# Each text counts as at least this many shingles when sizing blocks, to also bound rows per block.
_MIN_WEIGHT = 500


@dataclass(frozen=True)
class JaccardRule:
    """Parameters for linking near-duplicate texts.

    Two texts are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. Each LSH band has ``band_width`` MinHash values. ``tolerance`` bounds both the
    probability that a pair at the threshold shares no band and the posterior probability at which
    a pair is pruned.
    """

    width: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    band_width: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError(
                "the threshold must be in (0, 1] and the tolerance in (0, 1)"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands required to meet the tolerance."""
        miss_prob = 1 - self.threshold**self.band_width
        return math.ceil(math.log(self.tolerance, miss_prob)) if miss_prob else 1

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum matches among ``n_compared`` values for a pair to remain a candidate.

        Under a uniform prior, m matches give the match rate a Beta(m + 1, n_compared - m + 1)
        posterior, whose mass above p equals the Binomial(n_compared + 1, p) CDF at m. Sketches
        store one byte per value, so 1 in 256 values collide by chance.
        """
        p = Decimal(self.threshold + (1 - self.threshold) / 256)
        n_trials = n_compared + 1
        binomial_pmf = (
            math.comb(n_trials, m) * p**m * (1 - p) ** (n_trials - m)
            for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(binomial_pmf))


def cluster_near_duplicates(
    docs_df: DataFrame,
    rule: JaccardRule = JaccardRule(),
    *,
    shingles_per_block: int = 300_000,
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per ``doc_id``.

    ``n_links`` counts the other documents that meet the similarity threshold, ``class_id`` is the
    lowest id in the connected component, and ``kept`` flags the document with that id. Words are
    split on whitespace and lower-cased; shingles are compared by 64-bit hashes. There are no false
    positives, and the false negative probability is on the order of the rule's tolerance.

    A text shorter than the shingle width forms a single shingle, so null and blank texts are
    duplicates of each other. Rows with a null id are dropped, and rows that share an id are treated
    as one document with one of their texts. Other columns are ignored, and empty input produces an
    empty result. Buckets larger than ``shingles_per_block`` are split into tiles and compared
    across multiple tasks. Long texts are not truncated.
    """
    texts_df = select_id_and_text(docs_df).filter("doc_id is not null")
    texts_df = texts_df.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text"
    )
    passes = _JaccardPasses(rule)
    members_df, nodes_df = links.deduplicate_by_fingerprint(
        materialize(texts_df.mapInArrow(passes.sign, _SIGNATURE_SCHEMA))
    )
    nodes_df = materialize(nodes_df)

    tiles_df = links.assign_tiles(
        _find_candidate_buckets(nodes_df, shingles_per_block).join(nodes_df, "node")
    )
    candidates_df = materialize(
        links.repartition_by_tile(tiles_df, _TILE_KEYS).mapInArrow(
            passes.prune, tiles_df.schema
        )
    )

    join_keys = ["node", "text_hash"]
    candidate_texts_df = (
        texts_df.withColumnRenamed("id", "node")
        .join(
            prepare_lookup_table(candidates_df.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .dropDuplicates(join_keys)
    )
    tiles_with_text_df = links.repartition_by_tile(
        candidates_df.join(candidate_texts_df, join_keys), _TILE_KEYS
    )
    link_summary_df = tiles_with_text_df.mapInArrow(
        passes.verify, links.LINK_SUMMARY_SCHEMA
    )
    return links.assign_duplicate_clusters(
        members_df, link_summary_df
    ).withColumnRenamed("id", "doc_id")


def _find_candidate_buckets(nodes_df: DataFrame, shingles_per_block: int) -> DataFrame:
    """Return the nodes of each multi-node bucket, with the number of blocks to split it into."""
    postings_df = nodes_df.select(
        "node", "size", F.posexplode("buckets").alias("band", "bucket")
    )
    bucket_weight = F.sum(F.greatest("size", F.lit(_MIN_WEIGHT)))
    n_blocks = F.ceil(bucket_weight / shingles_per_block).alias("blocks")
    candidate_buckets_df = (
        aggregate_by_key(postings_df, "bucket", F.count("*").alias("nodes"), n_blocks)
        .filter("nodes > 1")
        .select("bucket", F.least("nodes", "blocks").alias("blocks"))
    )
    return postings_df.drop("size").join(candidate_buckets_df, "bucket")


class _JaccardPasses:
    """The three ``mapInArrow`` passes: signature computation, pruning and verification."""

    def __init__(self, rule: JaccardRule) -> None:
        self.rule = rule
        n_hashes = rule.bands * rule.band_width
        self.multipliers = hash_integers(np.arange(n_hashes)).astype(
            np.uint32
        ) | np.uint32(1)
        round_bounds = pairwise(
            [*range(0, n_hashes, _SKETCH_VALUES_PER_ROUND), n_hashes]
        )
        self.looks = [
            (slice(start, stop), rule.least_matches(stop))
            for start, stop in round_bounds
        ]

    def sign(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Replace each text with its shingle set fingerprint, LSH buckets and MinHash sketch."""
        for batch in rebatch_by_text_bytes(batches):
            shingles = shingle_sets(batch["text"], self.rule.width)
            starts = shingles.offsets[:-1]
            odd_hashes = shingles.values.astype(np.uint32) | np.uint32(1)
            minhashes = np.column_stack(
                [
                    np.minimum.reduceat(odd_hashes * multiplier, starts)
                    for multiplier in self.multipliers
                ]
            )
            signatures = hash_integers(
                minhashes + (np.arange(minhashes.shape[1]) << 32)
            )
            buckets = signatures.reshape(len(shingles), self.rule.bands, -1).sum(axis=2)
            hash_sums = [
                np.add.reduceat(hashes, starts)
                for hashes in (shingles.values, hash_integers(shingles.values))
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "text_hash": batch["text_hash"],
                    "fingerprint": _pack_rows(np.column_stack(hash_sums)),
                    "size": shingles.lengths,
                    "buckets": matrix_to_lists(buckets.view(np.int64)),
                    "sketch": _pack_rows(signatures.astype(np.uint8)),
                }
            )

    def prune(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Filter each tile to the rows in at least one candidate pair that survives pruning."""
        for batch in rebatch_by_group(batches, _TILE_KEYS):
            is_candidate = np.zeros(batch.num_rows, bool)
            for left, right in self._promising_pairs(batch):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def verify(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Regenerate the candidate pairs, check their exact similarity and summarise the links."""
        for batch in rebatch_by_group(rebatch_by_text_bytes(batches), _TILE_KEYS):
            yield summarise_links(batch, self._similar_pairs(batch))

    def _promising_pairs(self, batch: pa.RecordBatch) -> Iterator[Pairs]:
        bands = column_to_numpy(batch, "band")
        buckets = lists_to_matrix(batch["buckets"]).T.copy()
        sketches = RaggedArray.from_arrow(batch["sketch"]).values.reshape(
            batch.num_rows, -1
        )
        for left, right in iter_tile_pairs(batch, _TILE_KEYS):
            # Keep each pair only in its first matching band to avoid double counting.
            for band_idx, band_buckets in enumerate(buckets):
                no_earlier_match = (bands[left] <= band_idx) | (
                    band_buckets[left] != band_buckets[right]
                )
                left = left[no_earlier_match]
                right = right[no_earlier_match]
            match_counts = np.zeros(len(left), np.int64)
            for round_slice, min_matches in self.looks:
                match_counts += (
                    sketches[left, round_slice] == sketches[right, round_slice]
                ).sum(axis=1)
                is_candidate = match_counts >= min_matches
                left = left[is_candidate]
                right = right[is_candidate]
                match_counts = match_counts[is_candidate]
            yield left, right

    def _similar_pairs(self, batch: pa.RecordBatch) -> Iterator[Pairs]:
        shingles = shingle_sets(batch["text"], self.rule.width)
        unique_hashes, shingle_ids = np.unique(shingles.values, return_inverse=True)
        encoded_sets = RaggedArray(shingle_ids, shingles.offsets)
        set_sizes = shingles.lengths
        last_row_by_shingle = np.full(len(unique_hashes), -1)
        for left, right in self._promising_pairs(batch):
            intersection_sizes = np.zeros(len(left), np.int64)
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(left)), len(left)]
            ):
                left_row = left[start]
                right_sets = encoded_sets.take(right[start:stop])
                last_row_by_shingle[encoded_sets[left_row]] = left_row
                is_shared = last_row_by_shingle[right_sets.values] == left_row
                intersection_sizes[start:stop] = np.add.reduceat(
                    is_shared, right_sets.offsets[:-1], dtype=np.int64
                )
            is_similar = (
                intersection_sizes
                / (set_sizes[left] + set_sizes[right] - intersection_sizes)
                >= self.rule.threshold
            )
            yield left[is_similar], right[is_similar]


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()
