"""Tests for the positive-unlabelled quality classifier on held-out labels."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from faultcast.llm import jobs
from faultcast.llm.frames import read_table
from faultcast.llm.quality import (
    MIN_SCORE,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from faultcast.sources.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def generate_mixed_quality_texts(count, clean_fraction):
    """Return clean synthetic texts followed by texts corrupted in one of three ways."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:9] * 60,
    ]
    texts = [generate_text(40 + n % 90, n) for n in range(count)]
    return [
        text if n < clean_fraction * count else corruptions[n % 3](text)
        for n, text in enumerate(texts)
    ]


def test_held_out_accuracy(spark, fleet_dir):
    data_dir = fleet_dir("sf0.1")
    scores = jobs.quality_scores(spark, data_dir).collect()
    true_labels = {
        row.doc_id: row.quality
        for row in read_table(spark, data_dir, "labels").collect()
    }
    assert all(row.held_out == held_out(row.doc_id) for row in scores)
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        predictions = [
            r.predicted
            for r in scores
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) >= min_recall


@pytest.mark.parametrize("share", [0.3, 0.85])
def test_estimates_class_prior_and_accepts_unlabelled_positives(spark, share):
    is_trusted = (F.col("doc_id") < share * 900) & (F.col("doc_id") % 4 == 0)
    examples = materialize(
        make_documents_df(spark, generate_mixed_quality_texts(900, share)).withColumns(
            {"statistics": text_statistics(), "trusted": is_trusted}
        )
    )
    model = fit_quality_model(examples, max_examples=600)
    assert model.prior == pytest.approx(share, abs=0.05)
    is_correct = (model.score("statistics") >= MIN_SCORE) == (
        F.col("doc_id") < share * 900
    )
    assert examples.filter(is_correct).count() >= 0.98 * 900


def test_held_out_and_negative_labels_do_not_affect_scores(spark):
    docs = make_documents_df(spark, generate_mixed_quality_texts(200, 0.8))
    training_labels = [(n, 1) for n in range(0, 160, 2) if not held_out(n)]
    ignored_labels = [(n, 1 if held_out(n) else 0) for n in range(1, 200, 2)] + [
        (3, None),
        (None, 1),
    ]
    baseline_scores, noisy_scores = (
        sorted(
            score_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA)).collect()
        )
        for labels in (training_labels, training_labels * 2 + ignored_labels)
    )
    assert baseline_scores == noisy_scores


def test_scores_all_edge_case_rows(spark):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        generate_text(200_000, "long"),
        (None, "no id"),
        (1, "again"),
        (1, "again"),
    ]
    docs = make_documents_df(spark, generate_mixed_quality_texts(50, 0.8) + edge_cases)
    labels = spark.createDataFrame([(n, 1) for n in range(20)], LABELS_SCHEMA)
    scores = [row.score for row in score_quality(docs, labels).collect()]
    assert len(scores) == 50 + len(edge_cases) and all(
        0 <= score <= 1 for score in scores
    )


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_accepts_all_documents_without_positive_labels(spark, texts):
    scores = score_quality(
        make_documents_df(spark, texts), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [row.score for row in scores.collect()] == [1.0] * len(texts)
