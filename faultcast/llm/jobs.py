"""Corpus jobs: functions of ``(spark, data_dir)`` that run one operator over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.llm import bpe, capture_index, pii, warc
from faultcast.llm.boilerplate import remove_boilerplate
from faultcast.llm.chat import format_conversations
from faultcast.llm.decontamination import (
    ContainmentRule,
    summarise_contamination,
    find_leaks,
)
from faultcast.llm.frames import read_table
from faultcast.llm.jaccard import JaccardRule, cluster_near_duplicates
from faultcast.llm.pii_examples import generate_synthetic_examples
from faultcast.llm.pivots import PivotIndex, cluster_near_duplicate_vectors
from faultcast.llm.quality import MIN_SCORE, is_held_out, score_quality
from faultcast.llm.span_crf import fit_span_model
from faultcast.llm.suffixes import remove_repeated_passages
from faultcast.sources.workspace import resolve_output_location

# DuckDB reference queries that the tests use to verify two of the jobs.
BOILERPLATE_FREE_TEXTS_SQL = """
WITH lines AS (
  SELECT doc_id, source, line, position, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
  FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, position)
), widespread AS (
  SELECT trimmed, true AS removed FROM lines WHERE trimmed <> ''
  GROUP BY trimmed HAVING count(DISTINCT source) >= 10
), cleaned AS (
  SELECT doc_id, count(*) AS n_lines, count(removed) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (removed IS NULL), '') AS kept
  FROM lines LEFT JOIN widespread USING (trimmed) GROUP BY doc_id
)
SELECT doc_id, kept AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
  SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
  SELECT conv_id, count(*) AS n_turns,
    string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
    coalesce(string_agg(text, '' ORDER BY turn, text) FILTER (role = 'assistant'), '') AS loss
  FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(loss) AS loss_chars,
  sha256(loss) AS loss_sha256
FROM joined
"""


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all pages to indexed WARC archives, then read each record back by URL."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = resolve_output_location(spark, output_dir, "archive_pages")
    captures = warc.write_archives(
        pages, archive_dir, min_revisit_bytes=min_revisit_bytes
    )
    capture_index.build_index(captures, archive_dir)
    return warc.read_records(
        capture_index.look_up_captures(pages, archive_dir), archive_dir
    ).drop("payload")


def personal_data(
    spark: SparkSession, data_dir: str, *, examples: int = 3000
) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = pii.detect_pii(
        docs, fit_span_model(generate_synthetic_examples(docs, examples))
    )
    pattern_spans = F.filter("spans", lambda span: span.checked)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.PATTERN_KINDS),
        F.sha2(pii.format_spans(pattern_spans), 256).alias("base_sha256"),
        pii.format_spans(F.col("spans")).alias("spans"),
    )


def embedding_near_copies(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.98,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag one to keep per cluster."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return cluster_near_duplicate_vectors(embeddings, threshold=threshold, index=index)


def text_near_copies(
    spark: SparkSession, data_dir: str, *, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Cluster near-duplicate documents by word shingles and flag one to keep per cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"), rule)


def chat_texts(
    spark: SparkSession, data_dir: str, *, loss_role: str = "assistant"
) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), loss_role=loss_role
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Flag contaminated documents and count the benchmark items in each."""
    docs = read_table(spark, data_dir, "documents")
    return summarise_contamination(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"), rule)
    )


def boilerplate_free_texts(
    spark: SparkSession, data_dir: str, *, min_sites: int = 10
) -> DataFrame:
    """Remove boilerplate lines that appear in at least ``min_sites`` sources."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents"), min_sites=min_sites
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def quality_scores(
    spark: SparkSession, data_dir: str, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score document quality with a model trained on positive labels outside the 20% holdout."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= min_score).cast("int").alias("predicted"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Remove long passages that also appear in a document with a lower id."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=min_words
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenized = bpe.encode(
        docs, tokenizer_file or bpe.get_default_tokenizer_path(), decoded=True
    )
    return bpe.with_digests(tokenized).drop("ids")
