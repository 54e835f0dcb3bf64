"""Cross-document passage deduplication using a sparse word-level suffix array.

A *window* is a run of ``min_words`` words, and its *minimiser* is the position of its smallest
seed, a hash of ``seed_words`` words. Equal windows have their minimiser at the same offset, so only
suffixes that start at minimisers need sorting: about one in twenty. Adjacent sorted suffixes show
how far a match extends to the right, and their preceding words how far it extends to the left.
Overlapping matched windows are merged into passages of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultcast.llm.arrays import (
    Batches,
    RaggedArray,
    column_to_numpy,
    combine,
    hash_integers,
    gather_slices,
    concat_ranges,
    run_start_mask,
    rebatch_by_text_bytes,
)
from faultcast.llm.frames import aggregate_by_key, select_id_and_text
from faultcast.llm.words import Words, hash_shingles, split_words
from faultcast.sources.workspace import materialize

_SEED_SCHEMA = (
    "doc_id long, text_hash long, seeds array<struct<position: int, seed: long>>"
)
_SUFFIX_SCHEMA = (
    "doc_id long, text_hash long, position int, suffix binary, before binary"
)
_MATCH_SCHEMA = "doc_id long, text_hash long, start int, end int, window long, first_doc long, last_doc long"
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_RESULT_SCHEMA = (
    "doc_id long, text string, repeated_words long, removed_words long, "
    "removed_spans array<struct<start: int, end: int>>"
)
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def remove_repeated_passages(
    docs: DataFrame, *, min_words: int = 50, seed_words: int = 12
) -> DataFrame:
    """Remove passages of at least ``min_words`` that also occur in a document with a lower id.

    Returns per row: ``doc_id``, the remaining ``text``, ``repeated_words`` (in passages shared with
    any other document), ``removed_words``, and ``removed_spans`` as half-open code point ranges
    in the original text. Words are split on whitespace and compared case-sensitively by 32-bit
    hash. Repeats within a single document are ignored.

    Null text is treated as empty, and texts shorter than ``min_words`` are unchanged. Rows with a
    null id are dropped; rows with the same id are each cleaned but never match one another. Long
    texts are processed whole, other columns are ignored, and empty input gives empty output.
    Suffixes are range-partitioned to limit skew, so even a passage that occurs in a third of all
    documents is spread over many tasks.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must be between 1 and min_words")
    passes = _SuffixPasses(min_words, seed_words)
    texts = select_id_and_text(docs).filter("doc_id is not null")
    texts = texts.withColumn("text_hash", F.xxhash64("text"))

    # A suffix whose seed occurs in only one document cannot match, so prune it before the sort.
    seeds = materialize(texts.mapInArrow(passes.seeds, _SEED_SCHEMA)).select(
        *_DOCUMENT_KEYS, F.inline("seeds")
    )
    is_shared = (F.min("doc_id") != F.max("doc_id")).alias("several")
    positions = (
        seeds.join(
            aggregate_by_key(seeds, "seed", is_shared).filter("several"),
            "seed",
            "left_semi",
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.collect_set("position").alias("positions"))
    )

    sort_keys = ["suffix", "doc_id", "position"]
    matches = (
        texts.join(positions, _DOCUMENT_KEYS)
        .mapInArrow(passes.suffixes, _SUFFIX_SCHEMA)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(passes.matches, _MATCH_SCHEMA)
    )

    # Suffixes with the same seed can span batch boundaries, so merge the per-batch results.
    window_spec = Window.partitionBy("window")
    span = F.struct(
        "start", "end", (F.col("doc_id") > F.col("first_doc")).alias("removed")
    )
    spans = (
        matches.withColumns(
            {
                "first_doc": F.min("first_doc").over(window_spec),
                "last_doc": F.max("last_doc").over(window_spec),
            }
        )
        .filter("first_doc != last_doc")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.collect_set(span).alias("spans"))
    )
    return texts.join(spans, _DOCUMENT_KEYS, "left").mapInArrow(
        _remove_passages, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _Minimisers:
    """Each minimiser's row, position and seed, and the first and last window that selected it."""

    rows: np.ndarray
    positions: np.ndarray
    seeds: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


@dataclass(frozen=True)
class _SuffixPasses:
    """The ``mapInArrow`` passes that run on executors."""

    min_words: int
    seed_words: int

    @property
    def choices(self) -> int:
        """The number of seeds in a window."""
        return self.min_words - self.seed_words + 1

    def seeds(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Replace each text with the positions and seeds of its minimisers."""
        for batch in rebatch_by_text_bytes(batches):
            minimisers = self._minimisers(split_words(batch["text"]).hashes)
            fields = [
                minimisers.positions.astype(np.int32),
                minimisers.seeds.view(np.int64),
            ]
            seeds = pa.ListArray.from_arrays(
                minimisers.rows.searchsorted(np.arange(batch.num_rows + 1)),
                pa.StructArray.from_arrays(fields, ["position", "seed"]),
            )
            yield batch.select(_DOCUMENT_KEYS).append_column("seeds", seeds)

    def suffixes(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the suffix and left context of each selected minimiser, bounded by its windows."""
        for batch in rebatch_by_text_bytes(batches):
            words = split_words(batch["text"]).hashes
            minimisers = self._minimisers(words)
            positions = batch["positions"]
            is_selected = np.zeros(len(words.values), bool)
            parent_rows = positions.value_parent_indices().to_numpy()
            is_selected[words.offsets[parent_rows] + positions.flatten().to_numpy()] = (
                True
            )

            starts = words.offsets[minimisers.rows] + minimisers.positions
            left_len = minimisers.positions - minimisers.first_windows
            right_len = minimisers.last_windows + self.min_words - minimisers.positions
            mask = is_selected[starts]
            hashes = words.values.astype(np.uint32)
            starts = starts[mask]
            left_len = left_len[mask]
            right_len = right_len[mask]
            yield (
                batch.select(_DOCUMENT_KEYS)
                .take(minimisers.rows[mask])
                .append_column(
                    "position", pa.array(minimisers.positions[mask], pa.int32())
                )
                .append_column(
                    "suffix", gather_slices(hashes, starts, right_len).to_arrow()
                )
                .append_column(
                    "before",
                    gather_slices(
                        hashes[::-1], len(hashes) - starts, left_len
                    ).to_arrow(),
                )
            )

    def matches(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield matching windows of sorted suffixes as word ranges with min and max doc ids."""
        for batch in batches:
            rows, left_extents, group_ids, window_hashes, at_boundary = (
                self._equal_windows(batch)
            )
            doc_ids = column_to_numpy(batch, "doc_id")[rows]
            first_doc, last_doc = _group_min_max(doc_ids, group_ids)
            # An adjacent batch may contain a match with a lower doc id, or the only other match.
            pending = at_boundary & (doc_ids == first_doc)

            # Merge consecutive windows of a suffix into one range if their final outcome is equal.
            run_starts = np.flatnonzero(
                run_start_mask(rows, first_doc == last_doc, doc_ids == first_doc)
                | pending
            )
            run_ends = np.append(run_starts[1:], len(rows)) - 1
            should_emit = ((first_doc != last_doc) | pending)[run_starts]
            run_starts, run_ends = run_starts[should_emit], run_ends[should_emit]
            positions = column_to_numpy(batch, "position")[rows[run_starts]]
            # Only pending windows need shuffling by content hash. The rest are keyed by document.
            resolved_keys = combine(
                doc_ids[run_starts], doc_ids[run_starts] == first_doc[run_starts]
            )
            columns = {
                **{
                    key: column_to_numpy(batch, key)[rows[run_starts]]
                    for key in _DOCUMENT_KEYS
                },
                "start": (positions - left_extents[run_ends]).astype(np.int32),
                "end": (positions - left_extents[run_starts] + self.min_words).astype(
                    np.int32
                ),
                "window": np.where(
                    pending[run_starts], window_hashes[run_starts], resolved_keys
                ).view(np.int64),
                "first_doc": first_doc[run_starts],
                "last_doc": last_doc[run_starts],
            }
            yield pa.record_batch(_merge_overlaps(columns))

    def _minimisers(self, words: RaggedArray) -> _Minimisers:
        seeds = hash_shingles(words, self.seed_words)
        # Pack the position into the low 32 bits so the minimum key gives the leftmost minimum seed.
        position_mask = np.uint64(0xFFFFFFFF)
        min_keys = (seeds.values & ~position_mask) | np.arange(
            len(seeds.values), dtype=np.uint64
        )
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step

        windows = concat_ranges(
            seeds.offsets[:-1], np.maximum(words.lengths - self.min_words + 1, 0)
        )
        argmins = (min_keys[windows] & position_mask).astype(np.int64)
        run_offsets = np.append(np.flatnonzero(run_start_mask(argmins)), len(argmins))
        seed_idx = argmins[run_offsets[:-1]]
        first = windows[run_offsets[:-1]]
        last = windows[run_offsets[1:] - 1]
        rows = seeds.offsets.searchsorted(seed_idx, "right") - 1
        base = seeds.offsets[rows]
        return _Minimisers(
            rows, seed_idx - base, seeds.values[seed_idx], first - base, last - base
        )

    def _equal_windows(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return each window's suffix row, left extent, group id, hash and batch boundary flag.

        Two sorted suffixes share their first n words if and only if all suffixes between them do.
        Within such a run, windows are equal if their remaining words to the left also match.
        """
        suffixes, right_len = _unpack_and_pad(batch["suffix"], self.min_words)
        left_context, left_len = _unpack_and_pad(batch["before"], self.choices - 1)
        padded_lcp = np.logical_and.accumulate(
            suffixes[1:] == suffixes[:-1], axis=1
        ).sum(axis=1)
        lcp = np.append(
            0, np.minimum(padded_lcp, np.minimum(right_len[1:], right_len[:-1]))
        )

        extents = np.arange(self.choices)
        required_len = self.min_words - extents
        run_ids = np.cumsum(lcp[:, None] < required_len, axis=0)
        rows, left_extents = np.nonzero(
            (extents <= left_len[:, None]) & (required_len <= right_len[:, None])
        )
        left_hashes = _prefix_hashes(left_context)[rows, left_extents]
        _, group_ids = np.unique(
            combine(run_ids[rows, left_extents], left_extents, left_hashes),
            return_inverse=True,
        )

        window_hashes = combine(
            _prefix_hashes(suffixes)[rows, required_len[left_extents]], left_hashes
        )
        seed_runs = run_ids[rows, -1]
        return (
            rows,
            left_extents,
            group_ids,
            window_hashes,
            (seed_runs == 1) | (seed_runs == seed_runs[-1]),
        )


def _unpack_and_pad(packed: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack word hashes into a zero-padded matrix and return it with the row lengths."""
    words = RaggedArray.from_arrow(packed, np.uint32)
    padded = np.zeros((len(words), width), np.uint32)
    padded[np.arange(width) < words.lengths[:, None]] = words.values
    return padded, words.lengths


def _prefix_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """Return a matrix whose column n is the hash of each row's first n words."""
    positional_hashes = hash_integers(
        word_hashes + (np.arange(word_hashes.shape[1]) << 32)
    )
    return np.pad(np.cumsum(positional_hashes, axis=1), ((0, 0), (1, 0)))


def _group_min_max(
    values: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum of each value's group."""
    group_min = np.empty(group_ids.max() + 1, values.dtype)
    group_min[group_ids] = values
    group_max = group_min.copy()
    np.minimum.at(group_min, group_ids, values)
    np.maximum.at(group_max, group_ids, values)
    return group_min[group_ids], group_max[group_ids]


def _merge_overlaps(columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Merge overlapping ranges per text and ``window``; a repeated word produces many of them."""
    keys = [*_DOCUMENT_KEYS, "window"]
    order = np.lexsort([columns[name] for name in ("start", *keys)])
    columns = {name: values[order] for name, values in columns.items()}
    has_gap = columns["start"] > np.roll(columns["end"], 1)
    run_starts = np.flatnonzero(
        run_start_mask(*(columns[key] for key in keys)) | has_gap
    )
    ends = np.maximum.reduceat(columns["end"], run_starts)
    return {name: values[run_starts] for name, values in columns.items()} | {
        "end": ends
    }


def _remove_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        words, spans = split_words(batch["text"]), batch["spans"].flatten()
        word_offsets = words.hashes.offsets
        base = word_offsets[pc.list_parent_indices(batch["spans"]).to_numpy()]
        starts, ends, is_removed = (
            field.to_numpy(zero_copy_only=False) for field in spans.flatten()
        )
        repeated_idx = _range_mask(base + starts, base + ends, word_offsets[-1])
        removed_idx = _range_mask(
            (base + starts)[is_removed], (base + ends)[is_removed], word_offsets[-1]
        )
        text, removed_spans = _remove_words(words, removed_idx)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": text,
                "repeated_words": np.diff(repeated_idx.searchsorted(word_offsets)),
                "removed_words": np.diff(removed_idx.searchsorted(word_offsets)),
                "removed_spans": removed_spans,
            }
        )


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return the indices covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.flatnonzero(np.cumsum(deltas))


def _remove_words(words: Words, removed_idx: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Delete runs of words and return the remaining texts and the removed code point spans."""
    data = words.texts.values
    text_offsets = words.texts.offsets
    rows = words.hashes.offsets.searchsorted(removed_idx, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(removed_idx - np.arange(len(removed_idx)), rows)
    )
    run_ends = np.append(run_starts, len(removed_idx))[1:] - 1
    starts = words.starts[removed_idx[run_starts]]
    ends = words.ends[removed_idx[run_ends]]
    rows = rows[run_starts]

    removed_bytes = concat_ranges(starts, ends - starts)
    texts = RaggedArray(
        np.delete(data, removed_bytes),
        text_offsets - removed_bytes.searchsorted(text_offsets),
    )

    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    byte_offsets = text_offsets[rows], starts, ends
    text_start, start, end = (
        pos - continuations.searchsorted(pos) for pos in byte_offsets
    )
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start], _SPAN_TYPE.names
    ).cast(_SPAN_TYPE)
    span_offsets = rows.searchsorted(np.arange(len(text_offsets)))
    return texts.to_arrow(pa.string()), pa.ListArray.from_arrays(span_offsets, spans)
