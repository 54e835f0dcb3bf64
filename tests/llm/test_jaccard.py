"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from faultcast.llm import jobs
from faultcast.llm.frames import read_table
from faultcast.llm.jaccard import JaccardRule, cluster_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    expected_components,
    make_documents_df,
    replace_random_words,
    generate_text,
    collect_unique_rows,
    collect_texts,
    word_shingles,
)


def brute_force(texts):
    shingles = {
        doc_id: word_shingles((text or "").lower().split())
        for doc_id, text in texts.items()
    }

    def is_similar(a, b):
        n_shared = len(shingles[a] & shingles[b])
        return 5 * n_shared >= 4 * (len(shingles[a]) + len(shingles[b]) - n_shared)

    return expected_components(
        texts, [pair for pair in combinations(texts, 2) if is_similar(*pair)]
    )


def test_sample_corpus_matches_reference(spark, corpus_dir):
    expected = brute_force(collect_texts(read_table(spark, corpus_dir, "documents")))
    assert collect_unique_rows(jobs.text_near_copies(spark, corpus_dir)) == expected


def test_handles_multi_block_groups_and_edge_case_texts(spark, small_batches):
    base_text = generate_text(150, "base")
    long_text = generate_text(60_000, "long")
    boundary_words = generate_text(44, "edge").split()
    texts = [
        *(replace_random_words(base_text, 1 + n % 3, n) for n in range(60)),
        *[base_text, base_text.upper(), base_text.replace(" ", "\n")] * 10,
        *[
            long_text,
            replace_random_words(long_text, 500, 1),
            long_text[: len(long_text) // 2],
        ],
        # 32 of 40 shingles is exactly at the threshold; 25 of 32 is just below it.
        *(" ".join(boundary_words[:length]) for length in (44, 36, 29)),
        *EDGE_CASE_TEXTS * 2,
    ]
    clusters = cluster_near_duplicates(
        make_documents_df(spark, texts), shingles_per_block=8000
    )
    assert collect_unique_rows(clusters) == brute_force(dict(enumerate(texts)))


def test_handles_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(30, seed) for seed in "abc")
    rows = [(None, a), (1, a), (1, a), (2, a), (3, b), (3, c)]
    expected = {(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)}
    assert (
        collect_unique_rows(cluster_near_duplicates(make_documents_df(spark, rows)))
        == expected
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("compared", [32, 96, 175])
def test_prunes_when_posterior_falls_below_tolerance(compared):
    rule = JaccardRule(tolerance=1e-3)
    rates = np.linspace(0, 1, 200_001)

    def compute_posterior(matches):
        density = rates**matches * (1 - rates) ** (compared - matches)
        return density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    min_matches = rule.least_matches(compared)
    assert (
        compute_posterior(min_matches - 1)
        < rule.tolerance
        <= compute_posterior(min_matches)
    )
