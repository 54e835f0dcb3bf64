"""PII detection and redaction: validated regexes for clear-cut cases, a span model for the rest."""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultcast.llm.arrays import Batches, rebatch_by_text_bytes
from faultcast.llm.frames import broadcast, select_id_and_text
from faultcast.llm.span_crf import Span, SpanModel

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Emails are matched in two parts (local part and domain); the other kinds use one regex each.
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "checked": pa.bool_(),
        }
    )
)
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "spans": _SPANS_TYPE, "redacted": pa.string()}
)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id``, the PII ``spans`` and the ``redacted`` text for each row.

    A span has a ``kind`` and a half-open range of code points. ``checked`` is true for pattern
    matches: email addresses, IPv4 addresses, card numbers that pass the Luhn check, and
    international phone numbers. Model predictions are added unless a pattern match contains them.
    Spans are sorted by start, then kind, and may overlap. Redaction replaces them with ``<kind>``.

    Null text is treated as empty and has no spans. Duplicate rows and rows with null or duplicate
    ids are preserved. Long texts are not truncated, other columns are ignored, and empty input
    produces empty output.
    """
    # The model is safe to broadcast: its size is fixed regardless of the training data.
    broadcast_model = broadcast(docs.sparkSession, model)

    def detect_and_redact(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            texts = batch["text"]
            model_spans = broadcast_model.value.decode(texts)
            is_candidate = pc.match_substring_regex(texts, "[0-9@]").to_numpy(
                zero_copy_only=False
            )
            is_candidate[list(model_spans)] = True
            spans, redacted = [[]] * len(texts), []
            for row in np.flatnonzero(is_candidate):
                text = texts[row].as_py()
                spans[row] = _merge_spans(
                    find_pattern_spans(text), model_spans.get(row, [])
                )
                redacted.append(_redact_spans(text, spans[row]))
            texts = pc.replace_with_mask(
                texts, is_candidate, pa.array(redacted, texts.type)
            )
            yield pa.record_batch(
                [batch["doc_id"], spans, texts], schema=_RESULT_SCHEMA
            )

    return select_id_and_text(docs).mapInArrow(
        detect_and_redact, from_arrow_schema(_RESULT_SCHEMA)
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each kind and drop any that fail validation."""
    rules = (
        ("ip", _IP_PATTERN, _is_ipv4_address),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    return [(start, end, "email") for start, end in _find_email_spans(text)] + [
        (*match.span(), kind)
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning outward from each ``@`` to keep linear time on long words."""
    previous_end = at_offset = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(previous_end, at_offset)
        at_offset = domain.start()
        start = min_start + len(
            text[min_start:at_offset].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < at_offset:
            previous_end = domain.end()
            yield start, previous_end


def _is_ipv4_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _merge_spans(
    pattern_spans: list[Span], model_spans: list[Span]
) -> list[tuple[int, int, str, bool]]:
    pattern_spans = sorted(pattern_spans)
    starts = [start for start, _, _ in pattern_spans]
    max_ends = [0, *accumulate((end for _, end, _ in pattern_spans), max)]
    uncovered = [
        span
        for span in model_spans
        if span[1] > max_ends[bisect_right(starts, span[0])]
    ]
    ranks = {kind: rank for rank, kind in enumerate(PATTERN_KINDS)}
    spans = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in uncovered
    ]
    return sorted(spans, key=lambda span: (span[0], ranks.get(span[2], len(ranks))))


def _redact_spans(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    parts, cursor = [], 0
    for start, end, kind, _ in spans:
        if end > cursor:
            parts += [text[cursor:start], f"<{kind}>"]
            cursor = end
    return "".join([*parts, text[cursor:]])
