"""Benchmark decontamination: find short test items inside long documents.

For the same containment, Jaccard similarity is much lower in a long document than in a short one,
so no single MinHash signature length suits both. As in LSH Ensemble (Zhu et al., 2016), documents
and items are partitioned by size, and each pair of partitions uses the signature length required
by its worst case. Signatures use one-permutation MinHash (Li, Owen and Zhang, 2012): the leading
bits of a shingle's hash select a bin, and each bin stores its minimum hash. A document and an item
that match in any bin form a candidate pair, which is verified by exact shingle containment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.arrays import (
    Batches,
    RaggedArray,
    column_to_numpy,
    concat_ranges,
    slice_by_weight,
    rebatch_by_text_bytes,
)
from faultcast.llm.frames import broadcast, select_id_and_text
from faultcast.llm.words import shingle_sets
from faultcast.sources.workspace import materialize

_MATCH_SCHEMA = "doc_id long, item_id long, containment double"
# Size partition p holds the sets with 2 ** (p - 1) + 1 to 2 ** p shingles.
_SIZE_PARTITIONS = range(32)
_NUM_HASH_SLOTS = 1 << 24
_HITS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class ContainmentRule:
    """Parameters for detecting leaked benchmark items by shingle containment.

    A document leaks an item if it contains at least a ``threshold`` fraction of the item's
    ``width``-word shingles. ``tolerance`` is the false negative probability of the signatures for
    a leak exactly at the threshold.
    """

    width: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError(
                "the threshold must be in (0, 1] and the tolerance in (0, 1)"
            )

    def bin_bits(self, doc_partition: int, item_partition: int) -> int:
        """Return log2 of the signature length required for a pair of size partitions.

        The worst case is the largest union with the smallest intersection, which gives the lowest
        Jaccard similarity a leak can have. Each shared shingle is the minimum of its bin with
        probability (1 - exp(-load_factor)) / load_factor, and one such shingle is enough to match.
        """
        min_intersection = math.ceil(self.threshold * (2**item_partition // 2 + 1))
        max_union = 2**doc_partition + (1 - self.threshold) * 2**item_partition
        for bits in range(64):
            load_factor = max_union / 2**bits
            if (
                1 + math.expm1(-load_factor) / load_factor
            ) ** min_intersection <= self.tolerance:
                return bits
        return 64

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the shingle set of each text, ignoring case and punctuation."""
        return shingle_sets(texts, self.width, alphanumeric=True)


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    *,
    max_broadcast_shingles: int = 4_000_000,
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``, with the exact ``containment``.

    Words are lower-cased runs of letters and digits; shingles are compared by 64-bit hashes.
    A benchmark with up to ``max_broadcast_shingles`` shingles is indexed and broadcast, so the
    documents are read once and never shuffled. Larger benchmarks use a join, with the same result.

    Items that are null or have no words match nothing. An item shorter than a shingle only matches
    a document with exactly the same words. Rows with a null id are dropped, and duplicate ids use
    the highest containment among their texts. Long texts are searched in full and other columns
    are ignored. The result is empty if either input is empty.
    """
    texts = select_id_and_text(docs_df).filter("doc_id is not null")
    items = materialize(_shingle_benchmark_items(benchmark_df, rule))
    shingle_counts = dict(
        items.groupBy("partition").agg(F.sum(F.octet_length("shingles") / 8)).collect()
    )
    lengths = np.zeros((len(_SIZE_PARTITIONS), len(_SIZE_PARTITIONS)), np.int8)
    for item_partition in shingle_counts:
        lengths[:, item_partition] = [
            rule.bin_bits(doc_partition, item_partition)
            for doc_partition in _SIZE_PARTITIONS
        ]
    probe = (
        _probe_by_broadcast
        if sum(shingle_counts.values()) <= max_broadcast_shingles
        else _probe_by_join
    )
    matches_df = probe(texts, items, rule, lengths)
    return matches_df.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def summarise_contamination(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return ``contaminated``, ``n_items`` leaked and max ``containment`` per ``docs_df`` row."""
    doc_stats_df = leaks_df.groupBy("doc_id").agg(
        F.lit(True).alias("contaminated"),
        F.count("*").alias("n_items"),
        F.max("containment").alias("containment"),
    )
    joined_df = docs_df.select("doc_id").join(doc_stats_df, "doc_id", "left")
    return joined_df.fillna({"contaminated": False, "n_items": 0, "containment": 0.0})


def _shingle_benchmark_items(
    benchmark_df: DataFrame, rule: ContainmentRule
) -> DataFrame:
    def shingle_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            shingles = rule.sets(batch["text"])
            columns = [
                batch["item_id"],
                _assign_size_partitions(shingles),
                shingles.to_arrow(),
            ]
            yield pa.record_batch(columns, ["item_id", "partition", "shingles"])

    has_words = F.col("text").rlike(r"[\p{L}\p{M}\p{N}]")
    items = select_id_and_text(benchmark_df, "item_id").filter(
        F.col("item_id").isNotNull() & has_words
    )
    return items.mapInArrow(
        shingle_batches, "item_id long, partition byte, shingles binary"
    )


def _assign_size_partitions(shingles: RaggedArray) -> np.ndarray:
    return np.ceil(np.log2(shingles.lengths)).astype(np.int8)


class _MinHashValues(NamedTuple):
    """MinHash values, each with the row index and size partition of its shingle set.

    Signatures of different lengths are nested: a value appears in every signature with at least
    ``2 ** bits`` bins.
    """

    row: np.ndarray
    partition: np.ndarray
    bits: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, shingles: RaggedArray, max_bits: np.ndarray) -> _MinHashValues:
        """Compute signatures of sorted shingle sets, using ``2 ** max_bits[partition]`` bins.

        A hash is the minimum of its bin if its bin prefix differs from that of the previous hash.
        """
        differing_bits = shingles.values ^ np.roll(shingles.values, 1)
        bits = (65 - np.frexp(differing_bits.astype(np.float64))[1]).astype(np.int8)
        bits[shingles.offsets[:-1]] = 0
        partition = np.repeat(_assign_size_partitions(shingles), shingles.lengths)
        all_values = cls(
            shingles.owners, partition, bits, shingles.values.view(np.int64)
        )
        return all_values.take(bits <= max_bits[partition])

    def take(self, indexer: np.ndarray) -> _MinHashValues:
        """Select values by integer index or boolean mask."""
        return self._make(field[indexer] for field in self)


def _containment(item_shingles: np.ndarray, doc_shingles: np.ndarray) -> float:
    return float(
        np.mean(
            doc_shingles.take(doc_shingles.searchsorted(item_shingles), mode="clip")
            == item_shingles
        )
    )


class _ItemIndex:
    """Index of item signatures sorted by MinHash value, with a hash slot table as a prefilter."""

    def __init__(self, items: pa.Table, lengths: np.ndarray) -> None:
        self.ids = items["item_id"].to_numpy()
        self.lengths = lengths
        self.sets = RaggedArray.from_arrow(
            items["shingles"].combine_chunks(), np.uint64
        )
        minhashes = _MinHashValues.of(self.sets, lengths.max(axis=0))
        self.minima = minhashes.take(np.argsort(minhashes.value))
        self.occupied = np.zeros(_NUM_HASH_SLOTS, bool)
        self.occupied[minhashes.value & (_NUM_HASH_SLOTS - 1)] = True

    def candidates(self, doc_shingles: RaggedArray) -> Iterator[np.ndarray]:
        """Yield row indices of document-item pairs that match in a bin, in bounded batches."""
        probes = _MinHashValues.of(doc_shingles, self.lengths.max(axis=1))
        probes = probes.take(self.occupied[probes.value & (_NUM_HASH_SLOTS - 1)])
        starts = self.minima.value.searchsorted(probes.value)
        hit_counts = self.minima.value.searchsorted(probes.value, "right") - starts
        for chunk in slice_by_weight(hit_counts, _HITS_PER_BATCH):
            doc_hits = probes.take(
                np.repeat(np.arange(chunk.start, chunk.stop), hit_counts[chunk])
            )
            item_hits = self.minima.take(
                concat_ranges(starts[chunk], hit_counts[chunk])
            )
            is_match = (
                np.maximum(doc_hits.bits, item_hits.bits)
                <= self.lengths[doc_hits.partition, item_hits.partition]
            )
            yield np.unique([doc_hits.row[is_match], item_hits.row[is_match]], axis=1)


def _probe_by_broadcast(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule, lengths: np.ndarray
) -> DataFrame:
    index_bc = broadcast(texts.sparkSession, _ItemIndex(items.toArrow(), lengths))

    def probe_index(batches: Batches) -> Iterator[pa.RecordBatch]:
        index = index_bc.value
        for batch in rebatch_by_text_bytes(batches):
            doc_shingles = rule.sets(batch["text"])
            for doc_rows, item_rows in index.candidates(doc_shingles):
                pairs = (
                    (index.sets[item_row], doc_shingles[doc_row])
                    for doc_row, item_row in zip(doc_rows, item_rows)
                )
                scores = np.array([_containment(*pair) for pair in pairs])
                columns = [
                    column_to_numpy(batch, "doc_id")[doc_rows],
                    index.ids[item_rows],
                    scores,
                ]
                scored_batch = pa.record_batch(
                    columns, ["doc_id", "item_id", "containment"]
                )
                yield scored_batch.filter(scores >= rule.threshold)

    return texts.mapInArrow(probe_index, _MATCH_SCHEMA)


def _probe_by_join(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule, lengths: np.ndarray
) -> DataFrame:
    def build_postings(
        ids: pa.Array, shingles: RaggedArray, max_bits: np.ndarray
    ) -> pa.RecordBatch:
        row_indices, *columns = _MinHashValues.of(shingles, max_bits)
        return pa.record_batch(
            [ids.take(row_indices), *columns], ["id", "partition", "bits", "value"]
        )

    def compute_doc_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            yield build_postings(
                batch["doc_id"], rule.sets(batch["text"]), lengths.max(axis=1)
            )

    def compute_item_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_shingles = RaggedArray.from_arrow(batch["shingles"], np.uint64)
            yield build_postings(batch["item_id"], item_shingles, lengths.max(axis=0))

    def score_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            doc_shingles, item_shingles = rule.sets(
                batch["text"]
            ), RaggedArray.from_arrow(batch["shingles"], np.uint64)
            scores = pa.array(
                [
                    _containment(item_shingles[row], doc_shingles[row])
                    for row in range(len(doc_shingles))
                ]
            )
            yield batch.select(["doc_id", "item_id"]).append_column(
                "containment", scores
            )

    postings_schema = "id long, partition byte, bits byte, value long"
    bin_bits = F.lit(lengths.tolist())[F.col("own.partition")][F.col("item.partition")]
    candidates_df = (
        texts.mapInArrow(compute_doc_signatures, postings_schema)
        .alias("own")
        .join(
            items.mapInArrow(compute_item_signatures, postings_schema).alias("item"),
            "value",
        )
        .filter(F.greatest("own.bits", "item.bits") <= bin_bits)
        .select(F.col("own.id").alias("doc_id"), F.col("item.id").alias("item_id"))
        .distinct()
    )
    scored_df = (
        candidates_df.join(items, "item_id")
        .join(texts, "doc_id")
        .mapInArrow(score_candidates, _MATCH_SCHEMA)
    )
    return scored_df.filter(F.col("containment") >= rule.threshold)
