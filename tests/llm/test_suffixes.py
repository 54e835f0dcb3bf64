"""Tests for sparse suffix array deduplication against a brute-force n-gram index."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from faultcast.llm import jobs
from faultcast.llm.frames import read_table
from faultcast.llm.suffixes import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    collect_texts,
)


def brute_force(rows, width):
    def extract_ngrams(text):
        words = text.split()
        return [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]

    rows = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    postings, results = defaultdict(set), Counter()
    for doc_id, text in rows:
        for ngram in extract_ngrams(text):
            postings[ngram].add(doc_id)
    for doc_id, text in rows:
        repeated, removed = set(), set()
        for start, ngram in enumerate(extract_ngrams(text)):
            repeated.update(
                range(start, start + width) if len(postings[ngram]) > 1 else ()
            )
            removed.update(
                range(start, start + width) if min(postings[ngram]) < doc_id else ()
            )
        runs = groupby(
            enumerate(re.finditer(r"\S+", text)), lambda word: word[0] in removed
        )
        removed_runs = [
            [match for _, match in run] for is_removed, run in runs if is_removed
        ]
        spans = tuple((run[0].start(), run[-1].end()) for run in removed_runs)
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        results[doc_id, text, len(repeated), len(removed), spans] += 1
    return results


def collect_results(df):
    return Counter((*row[:4], tuple(map(tuple, row[4]))) for row in df.collect())


def test_sample_corpus(spark, corpus_dir):
    texts = collect_texts(read_table(spark, corpus_dir, "documents"))
    assert collect_results(jobs.repeated_passages(spark, corpus_dir)) == brute_force(
        texts.items(), 50
    )


@pytest.mark.parametrize(("width", "seed_words"), [(12, 3), (9, 1), (10, 10)])
def test_two_word_vocabulary_matches_brute_force(
    spark, small_batches, width, seed_words
):
    rows = [(n, generate_text(70, n, vocabulary=2)) for n in range(25)]
    docs = make_documents_df(spark, rows)
    result_df = remove_repeated_passages(docs, min_words=width, seed_words=seed_words)
    assert collect_results(result_df) == brute_force(rows, width)


def test_common_passage_and_edge_case_rows(spark, small_batches):
    common, at_threshold, too_short, long_text = (
        generate_text(n_words, n_words) for n_words in (80, 50, 49, 20_000)
    )
    texts = [
        *(
            f"{generate_text(n, (n, 1))} {common} {generate_text(40 - n, (n, 2))}"
            for n in range(40)
        ),
        *(
            f"{generate_text(30, (n, 3))} {at_threshold} {generate_text(30, (n, 4))} {too_short}"
            for n in range(2)
        ),
        at_threshold.replace(" ", "\n\u00a0"),
        long_text,
        replace_random_words(long_text, 100, 1),
        " ".join([generate_text(60, "only within one text")] * 2),
        *("same " * count for count in (70, 120)),
        *EDGE_CASE_TEXTS,
    ]
    same_id_text = generate_text(60, "twin")
    rows = [
        *enumerate(texts),
        (None, common),
        (5, texts[5]),
        (99, same_id_text),
        (99, f"{same_id_text} {common}"),
    ]
    assert collect_results(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == brute_force(rows, 50)


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
