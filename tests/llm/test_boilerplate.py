"""Test line deduplication against reference SQL and hand-computed cases."""

from __future__ import annotations

from collections import Counter

import duckdb
from pyspark.sql import functions as F

from faultcast.llm import jobs
from faultcast.llm.boilerplate import remove_boilerplate, find_frequent_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    generate_text,
    collect_unique_rows,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def test_sample_corpus_matches_reference(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = set(connection.sql(jobs.BOILERPLATE_FREE_TEXTS_SQL).fetchall())
    assert any(n_removed for *_, n_removed in expected)
    assert (
        collect_unique_rows(jobs.boilerplate_free_texts(spark, corpus_dir)) == expected
    )


def test_threshold_is_exact_with_low_precision_sketches(spark):
    lines = spark.range(1, 500).select(
        F.col("id").alias("line"), F.explode(F.sequence(F.lit(1), "id")).alias("site")
    )
    lines = lines.withColumn("site", F.xxhash64("line", "site"))
    frequent_lines = find_frequent_lines(
        lines.union(lines), min_sites=200, sketch_bits=7
    )
    assert collect_unique_rows(frequent_lines) == {(line,) for line in range(200, 500)}


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"menu\nline {n}" for n in range(30_000))
    cases = [
        ((1, "menu\nown\nown\n\n menu\r", "a"), ("own\nown\n", 5, 2)),
        ((2, "own\n\nhalf", "a"), ("own\n\nhalf", 3, 0)),
        ((3, "menu", "b"), ("", 1, 1)),
        ((3, "menu", "b"), ("", 1, 1)),
        ((3, "other\n\nmenu", "b"), ("other\n", 3, 1)),
        ((None, "half\nmenu", None), ("half", 2, 1)),
        ((4, None, "b"), (None, 0, 0)),
        ((5, "", "b"), ("", 1, 0)),
        ((6, long_text, "a"), (long_text.replace("menu\n", ""), 60_000, 30_000)),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame([row for row, _ in cases], SCHEMA)
    )
    cleaned = remove_boilerplate(docs, min_sites=2).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_removed) for row in cleaned
    )
    assert actual == Counter((row[0], *result) for row, result in cases)
    assert {row[name] for row in cleaned for name in CONFLICTING_COLUMNS} == {"extra"}


def test_min_article_chars_preserves_syndicated_articles(spark):
    article = f"{generate_text(40, 'first')}\n{generate_text(40, 'second')}"
    unique_text = generate_text(40, "own")
    cases = [
        ((1, article, "a"), (article, 0)),
        ((2, f"{article}\nvia a", "b"), (f"{article}\nvia a", 0)),
        ((3, f"menu\n{unique_text}\n{article}", "a"), (unique_text, 3)),
        ((4, "menu", "b"), ("", 1)),
        ((5, None, "b"), (None, 0)),
    ]
    docs = spark.createDataFrame([row for row, _ in cases], SCHEMA)
    cleaned = remove_boilerplate(docs, min_sites=2, min_article_chars=len(article))
    expected = {(row[0], *result) for row, result in cases}
    assert (
        collect_unique_rows(cleaned.select("doc_id", "text", "n_removed")) == expected
    )


def test_handles_empty_input(spark):
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).collect() == []
