"""Test the pipeline end to end on a synthetic corpus with data for each stage to remove."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    replace_random_words,
    generate_text,
    collect_texts,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BANNER = generate_text(6, "banner")
ITEM = generate_text(25, "item")
CLEAN_DOCS = {n: generate_text(100 + n, n) for n in range(120)}
LOW_QUALITY_DOCS = {
    200 + n: generate_text(100, -n).upper().replace(" ", "!! ") for n in range(1, 30)
}
CROSS_SITE_DUPLICATES = {310 + site: CLEAN_DOCS[70] for site in range(20)}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[50],
    301: replace_random_words(CLEAN_DOCS[110], 1, 0),
} | CROSS_SITE_DUPLICATES
CONTAMINATED_DOCS = {
    400: f"{generate_text(80, 'before')} {ITEM} {generate_text(40, 'after')}"
}
BANNER_ONLY_DOCS = {500: BANNER}


def write_corpus(spark, data_dir, rows):
    docs = add_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    tables = {
        "documents": docs.withColumn("n_removed", F.lit("extra")),
        "labels": spark.range(0, 120, 2).selectExpr("id AS doc_id", "1 AS quality"),
        "benchmark": spark.createDataFrame([(0, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"].dtypes


def test_stages_remove_expected_documents_and_rerun_reuses_output(
    spark, tmp_path, folder
):
    texts = CLEAN_DOCS | {n: f"{BANNER}\n{CLEAN_DOCS[n]}" for n in range(30)}
    texts |= LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | BANNER_ONLY_DOCS
    rows = [(n, text, "en", f"site{n % 20}", len(text)) for n, text in texts.items()]
    input_dtypes = write_corpus(spark, tmp_path, rows)
    encoded = corpus_pipeline.run(spark, str(tmp_path), output_dir=folder.path)

    stages = [spark.read.parquet((folder / name).path) for name in folder.names()[:4]]
    assert all(stage.dtypes == input_dtypes for stage in stages)
    assert collect_texts(stages[0]).keys() == texts.keys() - LOW_QUALITY_DOCS.keys()
    assert collect_texts(stages[1]) == CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    assert stages[1].filter("n_chars != length(text) or n_removed != 'extra'").isEmpty()
    assert collect_texts(stages[2]) == CLEAN_DOCS | CONTAMINATED_DOCS
    assert collect_texts(stages[3]) == CLEAN_DOCS
    assert sorted(
        row.doc_id for row in encoded.filter("n_tokens > 0").collect()
    ) == sorted(CLEAN_DOCS)

    files_before_rerun = set(Path(folder.path).rglob("*"))
    corpus_pipeline.run(spark, str(tmp_path), output_dir=folder.path)
    assert set(Path(folder.path).rglob("*")) == files_before_rerun


@pytest.mark.parametrize(
    ("rows", "ids"),
    [
        ([], []),
        (
            [
                (1, None, None, None, None),
                (3, "", "en", "a", 0),
                (None, "no id", "en", "a", 5),
            ]
            + [(5, generate_text(50_000, "long"), "en", "a", 0)] * 2,
            [None, 1, 5, 5],
        ),
    ],
    ids=["empty", "odd"],
)
def test_handles_empty_and_edge_case_input(spark, tmp_path, rows, ids):
    write_corpus(spark, tmp_path, rows)
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert [row.doc_id for row in encoded.orderBy("doc_id").collect()] == ids
