"""Corpus pipeline: filter, clean, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output and the input data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.llm import bpe
from faultcast.llm.boilerplate import remove_boilerplate
from faultcast.llm.decontamination import find_leaks
from faultcast.llm.frames import read_table, exclude_documents
from faultcast.llm.jaccard import cluster_near_duplicates
from faultcast.llm.quality import filter_by_quality
from faultcast.sources.workspace import resolve_output_location

# Shorter texts shared by many sources are treated as boilerplate, such as error pages.
MIN_ARTICLE_CHARS = 200


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop short documents left blank as a result.

    Articles duplicated across many sources are left intact so the next stage can keep one copy.
    """
    # Nest the input columns in a struct so added columns with the same name don't overwrite them.
    nested_df = docs.select(
        "doc_id", "text", "source", F.struct("*").dropFields("text").alias("rest")
    )
    is_boilerplate_only = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    cleaned_df = remove_boilerplate(
        nested_df, min_article_chars=MIN_ARTICLE_CHARS
    ).filter(~is_boilerplate_only)
    flattened_df = cleaned_df.select("text", "rest.*").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return flattened_df.to(docs.schema)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return exclude_documents(docs, cluster_near_duplicates(docs).filter(~F.col("kept")))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_documents(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ``ids``, with digests of the IDs and decoded text."""
    return bpe.with_digests(
        bpe.encode(docs, bpe.get_default_tokenizer_path(), decoded=True)
    )


STAGES = [
    ("quality", keep_good),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_leaks),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet.

    Pass the ``output_dir`` of an interrupted run to resume after its last completed stage.
    Null and empty texts are treated as having no words, and long texts are not truncated.
    Deduplication and decontamination filter by ID, so rows with a null ID pass both stages and
    rows sharing an ID are kept or dropped together. Extra columns are preserved by every stage
    except the last. Empty input produces empty output.
    """
    output_location = resolve_output_location(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_output = output_location / f"{stage_number}-{name}"
        if not stage_output.exists():
            with output_location.scratch_child("_writing") as temp_dir:
                stage(spark, docs, sf_dir).write.parquet((temp_dir / name).path)
                (temp_dir / name).move_to(stage_output)
        docs = spark.read.parquet(stage_output.path)
    return docs
