"""Vectorised chat formatting: render conversations as training text with a loss mask.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
No per-turn strings are built. Output byte offsets are computed from the lengths of the five
segments, and each segment is scattered into a single preallocated Arrow buffer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultcast.llm.arrays import (
    Batches,
    RaggedArray,
    rows_to_batches,
    column_to_numpy,
    group_offsets,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_bytes,
    rebatch_by_group,
)
from faultcast.llm.frames import sanitize_text
from faultcast.operators.relational import join_null_safe, prepare_lookup_table

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Escapes are applied in this order and undone in reverse. Escaped texts and roles never contain
# "<|", which prevents special token injection. Escaped roles also contain no newlines.
_TEXT_ESCAPES = (("<\\", "<\\\\"), ("<|", "<\\|"))
_ROLE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))

_PART_KEYS = ["conv_id", "section", "piece"]
_FORMATTED_SCHEMA = (
    "conv_id long, section long, piece long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns_df: DataFrame, *, loss_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``part``, the formatted ``text`` and ``loss_spans``: the half-open code
    point ranges of the ``loss_role`` texts, excluding markers. Each conversation produces one row,
    flagged ``whole``, unless its turn numbers cross a multiple of ``turns_per_part`` or its row
    count exceeds it. It is then split into several rows, which separate tasks can format.
    Concatenating them in ``part`` order gives the full text.

    Turns are ordered by turn number (nulls last), with ties broken by role and text. Null roles
    and texts are treated as empty, duplicate rows are kept as separate turns, and rows with a null
    id form one conversation. Long texts are not truncated, other columns are ignored, and empty
    input produces an empty result.
    """
    clean_df = turns_df.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.floor(F.col("turn") / turns_per_part).alias("section"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    ).fillna({"section": np.iinfo(np.int64).max})
    turn_window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "text"
    )
    escaped_df = clean_df.select(
        "conv_id",
        "section",
        F.floor((F.row_number().over(turn_window) - 1) / turns_per_part).alias("piece"),
        (F.col("role") == loss_role).alias("in_loss"),
        _replace_all(F.col("role"), _ROLE_ESCAPES).alias("role"),
        _replace_all(F.col("text"), _TEXT_ESCAPES).alias("text"),
    )
    formatted_df = escaped_df.mapInArrow(_format_batches, _FORMATTED_SCHEMA)
    is_split = (F.min("section") < F.max("section")) | (F.count("*") > turns_per_part)
    split_ids_df = prepare_lookup_table(
        clean_df.groupBy("conv_id").agg(is_split.alias("split")).where("split")
    )
    return join_null_safe(formatted_df, split_ids_df, ["conv_id"], "left").select(
        "conv_id",
        F.struct("section", "piece").alias("part"),
        F.col("split").isNull().alias("whole"),
        "text",
        "loss_spans",
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array with the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        role = _unescape(fields[0], _ROLE_ESCAPES)
        content = _unescape(fields[1], _TEXT_ESCAPES)
        return F.struct(role.alias("role"), content.alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss mask."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            text.substr(span.start + 1, span.end - span.start), _TEXT_ESCAPES
        )

    return F.array_join(F.transform(spans, extract_span), "")


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and digests of formatted conversations for reconciliation with the source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_sha256`` hashes the text covered by the loss mask. Single-row conversations are hashed
    without a shuffle. The parts of a split conversation are streamed in order through one task,
    which holds only a few in memory at a time.
    """
    turns = parse_turns(F.col("text"))
    turn_texts = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_df = formatted_df.select(
        "conv_id",
        "part",
        "whole",
        turn_texts.alias("turns"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").alias("chars"),
    )
    parts_df = parsed_df.withColumns(
        {"text": F.array_join("turns", ""), "turns": F.size("turns")}
    )
    unsplit_digests_df = parts_df.where("whole").select(
        "conv_id",
        "turns",
        F.sha2("text", 256),
        F.length("loss"),
        F.sha2("loss", 256),
        "chars",
    )
    split_df = (
        parts_df.where("not whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return split_df.mapInArrow(
        _digest_conversations, from_arrow_schema(_DIGEST_SCHEMA)
    ).union(unsplit_digests_df)


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return _replace_all(text, [(new, old) for old, new in reversed(escapes)])


def _format_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(rebatch_by_text_bytes(batches), _PART_KEYS):
        start_markers, newlines, end_markers = (
            pa.repeat(marker, len(batch)) for marker in (TURN_START, "\n", TURN_END)
        )
        segments = [start_markers, batch["role"], newlines, batch["text"], end_markers]
        text_idx, segments_per_turn = 3, len(segments)
        sources = [RaggedArray.from_arrow(segment) for segment in segments]
        byte_offsets = lengths_to_offsets(
            np.column_stack([source.lengths for source in sources]).ravel()
        )

        data_buffer = pa.allocate_buffer(byte_offsets[-1])
        output_bytes = np.frombuffer(data_buffer, np.uint8)
        for i, source in enumerate(sources):
            output_bytes[
                concat_ranges(byte_offsets[i:-1:segments_per_turn], source.lengths)
            ] = source.values
        part_offsets = group_offsets(batch, _PART_KEYS)
        offsets_buffer = pa.py_buffer(byte_offsets[part_offsets * segments_per_turn])
        texts = pa.LargeStringArray.from_buffers(
            len(part_offsets) - 1, offsets_buffer, data_buffer
        )

        char_offsets = lengths_to_offsets(
            np.column_stack([pc.utf8_length(s) for s in segments]).ravel()
        )
        loss_rows = np.flatnonzero(column_to_numpy(batch, "in_loss"))
        part_char_starts = char_offsets[
            np.repeat(part_offsets[:-1], np.diff(part_offsets))[loss_rows]
            * segments_per_turn
        ]
        span_bounds = [
            char_offsets[loss_rows * segments_per_turn + idx] - part_char_starts
            for idx in (text_idx, text_idx + 1)
        ]
        spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
        loss_spans = pa.ListArray.from_arrays(
            loss_rows.searchsorted(part_offsets), spans
        )
        yield (
            batch.select(_PART_KEYS)
            .take(part_offsets[:-1])
            .append_column("text", texts.cast(pa.string()))
            .append_column("loss_spans", loss_spans)
        )


def _digest_conversations(batches: Batches) -> Iterator[pa.RecordBatch]:
    parts = (
        part for batch in rebatch_by_text_bytes(batches) for part in batch.to_pylist()
    )
    digests = (
        _digest_conversation(*group)
        for group in groupby(parts, lambda part: part["conv_id"])
    )
    return rows_to_batches(digests, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["text"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["turns"]
        loss_chars += len(part["loss"])
        formatted_chars += part["chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
