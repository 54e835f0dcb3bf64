"""Synthetic texts and pure-Python reference implementations shared by the corpus tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id node root links copies bucket band size position positions line lines row document site "
    "content original key count score statistics trusted spans ids digest leaf part text_hash"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "two words",
    "Ünï\u00a0çödé\u2003字 😀 İß",
    "a\x00b \x1c c",
]


def generate_text(n_words: int, seed: object, vocabulary: int = 5000) -> str:
    """Generate a text of ``n_words`` synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ré su ta ne vi ßo pu".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Iterable | Mapping, id_col: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame of texts plus conflicting columns. Ids count from 0 unless provided."""
    items = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    rows = [
        text if isinstance(text, tuple) else (doc_id, text) for doc_id, text in items
    ]
    return add_conflicting_columns(
        spark.createDataFrame(rows, f"{id_col} long, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_texts(df: DataFrame, id_col: str = "doc_id") -> dict[int, str]:
    """Collect a small DataFrame into a mapping from id to text."""
    return {row[id_col]: row.text for row in df.select(id_col, "text").collect()}


def word_shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    """Return all shingles of ``width`` words; a shorter text yields a single shingle."""
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def expected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> set[tuple]:
    """Return ``(id, degree, root, is_root)`` per node; a component's root is its lowest id."""
    components = {node: {node} for node in nodes}
    degrees = Counter()
    for a, b in edges:
        degrees.update((a, b))
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        (node, degrees[node], min(members), node == min(members))
        for node, members in components.items()
    }


def collect_unique_rows(df: DataFrame) -> set[tuple]:
    """Collect rows as a set of tuples, asserting that there are no duplicates."""
    collected = [tuple(row) for row in df.collect()]
    assert len(set(collected)) == len(collected)
    return set(collected)
