"""Line deduplication: remove lines shared by many different sites.

Boilerplate is identified by distinct site count rather than raw frequency, since a single site may
repeat its own lines. HyperLogLog sketches estimate this count for each line in bounded space, and
only lines with an estimate near the threshold are counted exactly. Everything runs in Spark SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.sources.workspace import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6
# Texts that overlap by this fraction are near duplicates, with a Jaccard similarity above 0.8.
_DUPLICATE_FRACTION_THRESHOLD = 0.9


def remove_boilerplate(
    docs: DataFrame,
    *,
    site: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
    min_article_chars: int | None = None,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, keeping every row.

    Adds ``n_lines`` (the original line count) and ``n_removed``, overwriting existing columns with
    those names; other columns are preserved. Lines are split on line feeds and compared by 64-bit
    hash after trimming spaces, tabs and carriage returns. Blank lines are kept, and the resulting
    text may be empty.

    By default, an article duplicated across many sites is removed from all of them. If
    ``min_article_chars`` is set, a text of at least that length is left intact when 90% or more of
    it would be removed, so near-duplicate detection can keep one copy.

    Null texts stay null and have zero lines. Null sites are excluded from site counts, but their
    documents are still cleaned. Duplicate rows and rows with null or duplicate IDs are cleaned
    individually. Long texts are not truncated. Empty input produces empty output.
    """
    lines_df = materialize(_explode_hashed_lines(docs, site))
    boilerplate_positions_df = (
        lines_df.join(
            find_frequent_lines(lines_df, min_sites, sketch_bits), "line", "left_semi"
        )
        .groupBy("document")
        .agg(F.collect_set("position").alias("positions"))
    )

    # Nest the input columns in a struct to avoid name collisions with intermediate columns.
    nested_df = docs.select(F.struct("*").alias("row"), _document_join_key())
    joined_df = nested_df.join(boilerplate_positions_df, "document", "left").withColumn(
        "lines", F.split("row.text", "\n")
    )
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "positions"),
        lambda position: F.get("lines", position),
    )
    joined_df = joined_df.withColumn("rest", F.array_join(retained_lines, "\n"))
    should_strip = F.col("positions").isNotNull()
    if min_article_chars is not None:
        n_chars = F.length("row.text")
        should_strip &= (n_chars < min_article_chars) | (
            n_chars - F.length("rest") < _DUPLICATE_FRACTION_THRESHOLD * n_chars
        )
    cleaned_fields = F.struct(
        F.when(should_strip, F.col("rest")).otherwise(F.col("row.text")).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.when(should_strip, F.array_size("positions"))
        .otherwise(0)
        .cast("long")
        .alias("n_removed"),
    )
    row = F.col("row")
    for name in ("text", "n_lines", "n_removed"):
        row = row.withField(name, cleaned_fields[name])
    return joined_df.select(row.alias("row")).select("row.*")


def find_frequent_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return each ``line`` with at least ``min_sites`` distinct ``site`` values.

    Each task builds partial sketches of at most ``2 ** sketch_bits`` registers, which the
    aggregation merges, so even the most frequent line costs only one sketch per task.
    """
    error_margin = 1 + _SKETCH_ERROR_MARGIN * min_sites * 1.04 / math.sqrt(
        2**sketch_bits
    )
    approx_site_count = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    site_counts_df = lines_df.groupBy("line").agg(approx_site_count.alias("sites"))
    candidates_df = materialize(
        site_counts_df.filter(F.col("sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("sites") > min_sites + error_margin
    verified_df = (
        lines_df.join(candidates_df.filter(~is_above_margin), "line", "left_semi")
        .groupBy(F.struct("line").alias("key"))
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return (
        candidates_df.filter(is_above_margin)
        .select("line")
        .union(verified_df.select("key.line"))
    )


def _document_join_key() -> Column:
    """Build a non-null join key that only matches rows with the same ID and text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def _explode_hashed_lines(docs: DataFrame, site: str) -> DataFrame:
    site_hash = F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site")
    trimmed_line = F.btrim("line", F.lit(" \t\r"))
    return (
        docs.select(_document_join_key(), site_hash, "text")
        .select(
            "document",
            "site",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .filter(trimmed_line != "")
        .withColumn("line", F.xxhash64(trimmed_line))
    )
