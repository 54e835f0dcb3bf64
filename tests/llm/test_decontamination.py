"""Test the containment search against a brute-force comparison of documents and benchmark items."""

from __future__ import annotations

import re

import pytest

from faultcast.llm import jobs
from faultcast.llm.decontamination import ContainmentRule, find_leaks
from faultcast.llm.frames import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    collect_unique_rows,
    collect_texts,
    word_shingles,
)

parametrize_join_strategies = pytest.mark.parametrize(
    "limit", [10**6, -1], ids=["broadcast", "join"]
)


def brute_force(texts, items):
    def build_shingle_sets(texts_by_id):
        words_by_id = {
            key: re.findall(r"[^\W_]+", (text or "").lower())
            for key, text in texts_by_id.items()
        }
        return {
            key: word_shingles(words) for key, words in words_by_id.items() if words
        }

    shingles_by_item = build_shingle_sets(items)
    containment_scores = (
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in build_shingle_sets(texts).items()
        for item_id, item_shingles in shingles_by_item.items()
    )
    return {row for row in containment_scores if row[2] >= 0.8}


def test_sample_corpus_matches_reference(spark, corpus_dir):
    texts = collect_texts(read_table(spark, corpus_dir, "documents"))
    leaks = brute_force(
        texts, collect_texts(read_table(spark, corpus_dir, "benchmark"), "item_id")
    )
    scores_by_doc = {
        doc_id: [score for leak_doc_id, _, score in leaks if leak_doc_id == doc_id]
        for doc_id in texts
    }
    expected = {
        (doc_id, bool(scores), len(scores), max(scores, default=0))
        for doc_id, scores in scores_by_doc.items()
    }
    assert (
        leaks
        and collect_unique_rows(jobs.benchmark_leaks(spark, corpus_dir)) == expected
    )


@parametrize_join_strategies
def test_finds_leaks_across_item_and_document_sizes(spark, limit):
    items = [
        generate_text(n_words, ("item", n_words))
        for n_words in (5, 6, 9, 14, 30, 60, 400)
    ]
    injected_passages = [
        *items,
        items[4].title().replace(" ", ", "),
        replace_random_words(items[5], 1, 0),
        replace_random_words(items[5], 8, 0),
        # Eight of the item's ten shingles exactly meet the threshold; seven fall below it.
        *(" ".join(items[3].split()[:n_words]) for n_words in (12, 11)),
    ]
    texts = [
        f"{generate_text(n_words, (n_words, n))} {passage} {generate_text(n_words // 3, n)}"
        for n_words in (0, 50, 2000, 30_000)
        for n, passage in enumerate(injected_passages)
    ]
    texts, items = texts + EDGE_CASE_TEXTS, [*items, None, "", "?!", "two words"]
    benchmark = make_documents_df(spark, items, "item_id")
    leaks = find_leaks(
        make_documents_df(spark, texts), benchmark, max_broadcast_shingles=limit
    )
    assert collect_unique_rows(leaks) == brute_force(
        dict(enumerate(texts)), dict(enumerate(items))
    )


@parametrize_join_strategies
def test_handles_null_and_duplicate_ids(spark, limit):
    item = generate_text(20, "item")
    docs = make_documents_df(spark, [(1, item), (1, item), (1, "other"), (None, item)])
    benchmark = make_documents_df(
        spark, [(7, item), (7, item), (None, item)], "item_id"
    )
    assert collect_unique_rows(
        find_leaks(docs, benchmark, max_broadcast_shingles=limit)
    ) == {(1, 7, 1.0)}


@pytest.mark.parametrize(("texts", "items"), [([], ["some item"]), (["some text"], [])])
def test_handles_empty_input(spark, texts, items):
    assert (
        find_leaks(
            make_documents_df(spark, texts), make_documents_df(spark, items, "item_id")
        ).collect()
        == []
    )


def test_signature_size_increases_with_document_size_and_decreases_with_item_size():
    rule = ContainmentRule()
    assert rule.bin_bits(14, 5) == rule.bin_bits(10, 5) + 4
    assert rule.bin_bits(14, 9) < rule.bin_bits(14, 6) < 14
