"""Tests for PII patterns, the span model and its inference algorithms. All entities are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultcast.llm import jobs
from faultcast.llm.frames import read_table
from faultcast.llm.pii import PATTERN_KINDS, detect_pii, find_pattern_spans
from faultcast.llm.pii_examples import inject_entities, generate_synthetic_examples
from faultcast.llm.segments import FEATURE_BITS, Tokens
from faultcast.llm.span_crf import (
    SPANS_TYPE,
    SpanModel,
    fit_span_model,
    compute_marginals,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_texts,
)


def find_reference_matches(text):
    def digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn(numbers):
        weighted = (
            n * (1 + position % 2) for position, n in enumerate(reversed(numbers))
        )
        return sum(n // 10 + n % 10 for n in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_labellings(n_tokens, n_kinds, start=0):
    """Yield every list of non-overlapping (first, last, kind) segments."""
    yield []
    for first in range(start, n_tokens):
        for last in range(first, n_tokens):
            for rest in enumerate_labellings(n_tokens, n_kinds, last + 1):
                yield from ([(first, last, kind), *rest] for kind in range(n_kinds))


def adjacent_kind_pairs(labelling):
    return [(a[2], b[2]) for a, b in zip(labelling, labelling[1:]) if a[1] + 1 == b[0]]


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return fit_span_model(
        generate_synthetic_examples(read_table(spark, corpus_dir, "documents"))
    )


@settings(max_examples=2000)
@given(
    st.lists(
        st.sampled_from([*"@.+- _(é0", "a@b.c", "255", "256", ".1", "0000", "4242" * 3])
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_matches(
        "".join(fragments)
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lattice = rng.normal(size=(5, 5, 1, 2))
    transitions = rng.normal(size=(2, 2))
    span_mass = np.zeros_like(lattice)
    transition_mass = np.zeros((2, 2))
    normalizer = 0
    for labelling in enumerate_labellings(5, 2):
        cells = [(first, last - first, 0, kind) for first, last, kind in labelling]
        score = sum(lattice[c] for c in cells) + sum(
            transitions[t] for t in adjacent_kind_pairs(labelling)
        )
        weight = math.exp(score)
        normalizer += weight
        for cell in cells:
            span_mass[cell] += weight
        for pair in adjacent_kind_pairs(labelling):
            transition_mass[pair] += weight
    for actual, expected in zip(
        compute_marginals(lattice, transitions), (span_mass, transition_mass)
    ):
        np.testing.assert_allclose(actual, expected / normalizer, atol=1e-5)


@pytest.mark.parametrize("seed", range(10))
def test_decode_returns_highest_scoring_labelling(seed):
    rng = np.random.default_rng(seed)
    texts = pa.array(["1 2 3 4 5 6"])
    weights = rng.normal(scale=0.3, size=(1 << FEATURE_BITS, 2))
    random_model = SpanModel("ab", weights, rng.normal(size=(2, 2)))
    ((first, last, features),) = Tokens(texts).candidates()
    scores = dict(zip(zip(first, last), random_model.scores(features)))

    def total_score(labelling):
        span_score = sum(scores[first, last][kind] for first, last, kind in labelling)
        return span_score + sum(
            random_model.touching[pair] for pair in adjacent_kind_pairs(labelling)
        )

    best = [
        (2 * a, 2 * b + 1, "ab"[kind])
        for a, b, kind in max(enumerate_labellings(6, 2), key=total_score)
    ]
    assert random_model.decode(texts).get(0, []) == best


def test_precision_and_recall_on_unseen_vocabulary(model):
    texts, true_spans = zip(
        *(inject_entities(generate_text(30, n), random.Random(n)) for n in range(1000))
    )
    predicted = {
        (row, span)
        for row, spans in model.decode(pa.array(texts)).items()
        for span in spans
    }
    expected = {(row, span) for row, spans in enumerate(true_spans) for span in spans}
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_model_redacts_pii_missed_by_patterns(spark, model):
    redactions = {
        "écris à jo [at] post [dot] org vite": "écris à <email> vite",
        "ask Dr. Vera Olin or call (202) 555-0147 today": "ask Dr. <name> or call <phone> today",
        "she lives at 12 Maple Street with us": "she lives at <address> with us",
        "set password=0a1b2c3d4e5f6a7b8c now": "set password=<secret> now",
        "mail jo@example.com from 10.0.0.1": "mail <email> from <ip>",
    }
    clean_text = "version 2.0 of 2024-01-15 cost $120.50 for 35 people"
    redactions[clean_text] = clean_text
    result_df = detect_pii(make_documents_df(spark, list(redactions)), model).orderBy(
        "doc_id"
    )
    assert [row.redacted for row in result_df.collect()] == list(redactions.values())


def test_sample_corpus(spark, corpus_dir):
    texts = collect_texts(read_table(spark, corpus_dir, "documents"))
    rows = jobs.personal_data(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        spans = sorted(find_reference_matches(text), key=lambda span: span[0])
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            spans or re.search(r"\d{16}|[0-9a-fA-F]{40}", text)
        )


def test_edge_case_rows(spark, model):
    long_text = f"{'a' * 300_000} {'7' * 300_000} {generate_text(100_000, 'long')} jo@example.com"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (None, "1.2.3.4"),
        *[(21, "a@b.cc")] * 2,
    ]
    results = detect_pii(make_documents_df(spark, rows), model).collect()
    validated_spans = [
        (r.doc_id, [span[:3] for span in r.spans if span.checked]) for r in results
    ]
    expected = [
        (doc_id, find_reference_matches((text or "")[-20:])) for doc_id, text in rows
    ]
    expected[len(EDGE_CASE_TEXTS)] = (
        20,
        [(len(long_text) - 14, len(long_text), "email")],
    )
    assert validated_spans == expected
    assert [r.redacted for r in results[: len(EDGE_CASE_TEXTS)]] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert (
        detect_pii(
            docs, fit_span_model(generate_synthetic_examples(docs, 100))
        ).collect()
        == []
    )
    untrained = fit_span_model(
        spark.createDataFrame([], f"text string, spans {SPANS_TYPE}")
    )
    assert untrained.decode(pa.array(["call 202-555-0147"])) == {}
