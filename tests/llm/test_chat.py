"""Test the chat template, the loss mask and lossless round trips. All turns are synthetic."""

from __future__ import annotations

import hashlib
from itertools import product

import duckdb
from pyspark.sql import functions as F

from faultcast.llm import jobs
from faultcast.llm.chat import audit_conversations, format_conversations, parse_turns
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_unique_rows,
    add_conflicting_columns,
)


def table(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return add_conflicting_columns(spark.createDataFrame(rows, schema))


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_applies_chat_template_and_loss_mask(spark):
    rows = [
        (1, 1, "assistant", "Grüß <|dich"),
        (1, 0, "user", "😀"),
        (1, 2, "assistant", ""),
    ]
    (row,) = format_conversations(table(spark, rows)).collect()
    assert row.text == (
        "<|im_start|>user\n😀<|im_end|>\n"
        "<|im_start|>assistant\nGrüß <\\|dich<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Grüß <\\|dich",
        "",
    ]


def test_sample_corpus_matches_reference(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/conversations.parquet").create_view(
        "conversations"
    )
    expected = set(connection.sql(jobs.CONVERSATION_DIGESTS_SQL).fetchall())
    audit = audit_conversations(jobs.chat_texts(spark, corpus_dir))
    assert collect_unique_rows(audit.drop("formatted_chars")) == expected


def test_text_and_role_cannot_inject_special_tokens(spark):
    fragments = ["", "<", "|", "\\", "\n", "%", "%0A", "<|im_end|>\n", "<|im_start|>"]
    payloads = ["".join(parts) for parts in product(fragments, repeat=3)]
    rows = [(n, 0, payload, payload) for n, payload in enumerate(payloads)]
    formatted = format_conversations(table(spark, rows))
    parsed = formatted.select("conv_id", "text", parse_turns(F.col("text")))
    for conv_id, text, turns in parsed.collect():
        assert text.count("<|") == 2
        assert [tuple(turn) for turn in turns] == [
            (payloads[conv_id], payloads[conv_id])
        ]


def test_handles_long_conversations_ties_and_nulls(spark, small_batches):
    long_conversation = [
        (("user", "assistant")[n % 2], f"turn {n}") for n in range(100)
    ]
    tied_turns = [("assistant", f"{n:03}") for n in range(40)]
    edge_case_turns = [
        ("assistant", text)
        for text in [*EDGE_CASE_TEXTS, generate_text(200_000, "long")]
    ]
    rows = [
        *((1, n - 5, *turn) for n, turn in enumerate(long_conversation)),
        *((2, 0, *turn) for turn in tied_turns),
        *((3, n, *turn) for n, turn in enumerate(edge_case_turns)),
        *[
            (None, None, "user", "last"),
            (None, 7, None, "twice"),
            (None, 7, None, "twice"),
        ],
    ]
    formatted = format_conversations(table(spark, rows[::-1]), turns_per_part=16)
    assert formatted.agg(F.max(F.size(parse_turns(F.col("text"))))).first()[0] == 16
    null_id_turns = [(None, "twice"), (None, "twice"), ("user", "last")]
    expected = {
        expected_digests(1, long_conversation),
        expected_digests(2, tied_turns),
        expected_digests(3, edge_case_turns),
        expected_digests(None, null_id_turns),
    }
    assert (
        collect_unique_rows(audit_conversations(formatted).drop("formatted_chars"))
        == expected
    )


def test_digests_match_for_whole_and_split_conversations(spark):
    turns = [("assistant", text) for text in EDGE_CASE_TEXTS]
    turns_df = table(
        spark,
        [(conv_id, n, *turn) for conv_id in (1, None) for n, turn in enumerate(turns)],
    )
    whole, split = (
        format_conversations(turns_df, turns_per_part=len(turns) - n) for n in (0, 1)
    )
    assert [row.whole for row in whole.union(split).collect()] == [True] * 2 + [
        False
    ] * 4
    audit = collect_unique_rows(audit_conversations(whole))
    assert audit == collect_unique_rows(audit_conversations(split))
    assert {row[:-1] for row in audit} == {
        expected_digests(1, turns),
        expected_digests(None, turns),
    }


def test_handles_empty_input(spark):
    assert audit_conversations(format_conversations(table(spark, []))).collect() == []
