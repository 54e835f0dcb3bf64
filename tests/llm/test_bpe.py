"""Test BPE tree concatenation against full-text encoding by the tokenizers library."""

from __future__ import annotations

import hashlib
from collections import Counter
from functools import cache
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from faultcast.llm import bpe, jobs
from faultcast.llm.frames import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_unique_rows,
    collect_texts,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)
# Synthetic fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [
    *"a's!1 \n\u00a0Σİ字😀\u0301\u0323\u1100\u1161\u11a8",
    "the",
    "'ll",
    "<|endoftext|>",
]


def tokenizer_file(name):
    return Path(bpe.get_default_tokenizer_path()).with_name(name)


@cache
def codec_of(name):
    return bpe.CachedTokenizer(tokenizer_file(name).read_text(encoding="utf-8"))


def encode_reference(name, text):
    tokenizer = codec_of(name).tokenizer
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4"), tokenizer.decode(ids, skip_special_tokens=False)


def test_sample_corpus_matches_reference(spark, corpus_dir):
    expected = set()
    for doc_id, text in collect_texts(
        read_table(spark, corpus_dir, "documents")
    ).items():
        ids, decoded = encode_reference("word_bpe_49k.json", text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), decoded.encode())
        )
        expected.add((doc_id, len(ids), *digests))
    assert collect_unique_rows(jobs.token_digests(spark, corpus_dir)) == expected


@parametrize_tokenizers
@settings(max_examples=150)
@given(
    runs=st.lists(
        st.tuples(
            st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 9, 150, 700])
        )
    ),
    leaf_chars=st.integers(50, 600),
)
def test_concatenated_leaves_match_full_text_encoding(name, runs, leaf_chars):
    text = "".join(fragment * count for fragment, count in runs)
    leaves = [
        (leaf, encode_reference(name, leaf)[0])
        for leaf in bpe.split_text_recursively(text, leaf_chars)
    ]
    full_text, ids = codec_of(name).concatenate(leaves)
    assert (
        full_text == text and ids.tolist() == encode_reference(name, text)[0].tolist()
    )


def encode_by_words(codec, texts):
    batches = codec.encode_batches([pa.record_batch({"text": texts})])
    return [ids[row].tolist() for _, ids in batches for row in range(len(ids))]


@parametrize_tokenizers
@settings(max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, *".,?\r$"])).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    expected = [encode_reference(name, text)[0].tolist() for text in texts]
    assert encode_by_words(codec_of(name), texts) == expected


def test_excludes_separators_that_could_split_a_token():
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    assert bpe.CachedTokenizer(tokenizer.to_str()).separators == " \n.,!?"
    tokenizer.add_tokens(["e.g."])
    assert bpe.CachedTokenizer(tokenizer.to_str()).separators == " \n"
    tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(r" ?\w+| ?[^\s\w]+\n*|\s+"), "isolated"
    )
    assert bpe.CachedTokenizer(tokenizer.to_str()).separators == " "


def test_cache_avoids_reencoding_and_respects_size_limit():
    name = "word_bpe_49k.json"
    codec = bpe.CachedTokenizer(
        tokenizer_file(name).read_text(encoding="utf-8"), memo_bytes=20_000
    )
    texts = [
        generate_text(100, "first"),
        *(generate_text(2000, seed) for seed in range(3)),
        "z" * 30_000,
    ]
    for text in texts:
        assert encode_by_words(codec, [text]) == [
            encode_reference(name, text)[0].tolist()
        ]
        assert codec.memo.nbytes <= 20_000
    codec.tokenizer = Mock(wraps=codec.tokenizer)
    assert encode_by_words(codec, texts[:1]) == [
        encode_reference(name, texts[0])[0].tolist()
    ]
    codec.tokenizer.encode.assert_not_called()


def test_concatenate_reencodes_only_a_small_window(monkeypatch):
    name = "word_bpe_49k.json"
    text = generate_text(20_000, "long")
    leaves = [
        (leaf, encode_reference(name, leaf)[0])
        for leaf in bpe.split_text_recursively(text, 20_000)
    ]
    tokenizer_spy = Mock(wraps=codec_of(name).tokenizer)
    monkeypatch.setattr(codec_of(name), "tokenizer", tokenizer_spy)
    codec_of(name).concatenate(leaves)
    assert (
        0
        < sum(len(call.args[0]) for call in tokenizer_spy.encode.call_args_list)
        < len(text) / 10
    )


@parametrize_tokenizers
def test_handles_long_texts_and_edge_case_rows(spark, small_batches, name):
    long_text = generate_text(20_000, "long")
    texts_without_separators = ["a" * 9001, long_text.replace(" ", "")]
    texts = [
        *EDGE_CASE_TEXTS,
        *texts_without_separators,
        " ".join(TEXT_FRAGMENTS),
        "  ".join(TEXT_FRAGMENTS) * 40,
    ]
    rows = [
        *enumerate(texts),
        (50, long_text),
        (50, long_text),
        (50, long_text[1:]),
        (None, long_text),
        (None, "x"),
    ]
    path = str(tokenizer_file(name))
    result = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), path, leaf_chars=1000), path
    ).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids, decoded = encode_reference(name, text)
        expected[doc_id, len(ids), ids.tobytes(), decoded] += 1
    assert (
        Counter((r.doc_id, r.n_tokens, bytes(r.ids), r.decoded) for r in result)
        == expected
    )


def test_handles_empty_input(spark):
    assert (
        bpe.encode(
            make_documents_df(spark, []), bpe.get_default_tokenizer_path(), decoded=True
        ).collect()
        == []
    )
