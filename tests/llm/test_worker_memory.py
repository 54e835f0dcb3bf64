"""Tests that tokenization leaves enough memory for later stages that reuse the Python worker."""

from __future__ import annotations

import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa

from faultcast.llm import bpe
from faultcast.llm.arrays import rebatch_by_text_bytes
from faultcast.llm.words import shingle_sets


def run_in_new_process(task):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(task).result()


def resident_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def new_codec():
    return bpe.CachedTokenizer(
        Path(bpe.get_default_tokenizer_path()).read_text(encoding="utf-8")
    )


def generate_unique_word_texts(start, stop):
    """Generate synthetic texts in which every word is unique."""
    texts = [
        " ".join(map(str, range(offset, offset + 100)))
        for offset in range(start, stop, 100)
    ]
    return [pa.record_batch({"text": texts})]


def mb_left_behind_by_encoding():
    batches = generate_unique_word_texts(0, 400_000)
    baseline_mb = resident_mb()
    assert sum(len(ids) for _, ids in new_codec().encode_batches(batches)) == 4000
    for batch in rebatch_by_text_bytes(generate_unique_word_texts(0, 1000)):
        shingle_sets(batch["text"], 5)
    return resident_mb() - baseline_mb


def peak_bytes_per_byte_of_memo():
    tokenizer = new_codec()
    for start in range(0, 400_000, 20_000):
        list(
            tokenizer.encode_batches(generate_unique_word_texts(start, start + 20_000))
        )
    return pa.default_memory_pool().max_memory() / tokenizer.memo.nbytes


def test_encoding_memory_is_released_for_next_stage():
    assert run_in_new_process(mb_left_behind_by_encoding) < 50


def test_lookup_peak_memory_is_bounded_relative_to_cache_size():
    assert run_in_new_process(peak_bytes_per_byte_of_memo) < 3
