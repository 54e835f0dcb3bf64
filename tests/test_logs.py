"""Tests for log reading, parsing and template mining. All log lines are synthetic."""

from __future__ import annotations

import re

import pytest

from faultcast.operators.logs import (
    LineFormat,
    count_log_templates,
    parse_console_lines,
    parse_log_lines,
)
from faultcast.operators.template_mining import mine_templates
from faultcast.plans.catalog import JOBS
from faultcast.sources.log_files import CORRUPT_RECORD, read_logs
from faultcast.sources.schemas import EXPORT_RECORD
from faultcast.streaming.replay import catch_up
from faultcast.streaming.sinks import append_sink
from tests.support import assert_rows, at, query

TIME = "2024-01-01 00:00:00.000000"
LINE_PREFIX = f"{TIME} dev-7 temp value=-1.50"


def make_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "event_id bigint, line string")


def test_unparseable_lines_are_kept_with_null_fields(spark):
    valid_line = LINE_PREFIX + " {}"
    invalid_lines = [
        None,
        "",
        LINE_PREFIX,
        valid_line + " ",
        valid_line + "\n",
        valid_line.replace("01-01", "02-30"),
        valid_line.replace("7", "٧"),
    ]
    invalid_lines.append("\n".join([TIME, "7", "temp", "1.50", "{}", ""]))
    parsed_df = parse_console_lines(
        make_lines_df(spark, [valid_line, *invalid_lines])
    ).drop("event_id")
    expected = [(line, None, None, None, None, False, None) for line in invalid_lines]
    assert_rows(parsed_df, [(valid_line, at(), 7, "temp", -1.5, True, None), *expected])


def test_code_requires_valid_json_with_top_level_32_bit_integer(spark):
    expected_codes = {
        '{"k": -2147483648}': -(2**31),
        '{"msg": "$1 \\\\ ' + "x" * 50_000 + ' ", "k": 3}': 3,
        '{"k": 2147483648}': None,
        '{"k": 1.0}': None,
        '{"k": "1"}': None,
        '{"K": 1}': None,
        '{"inner": {"k": 1}}': None,
        "{'k': 1}": None,
        '{"k": 1, "msg": }': None,
        '{"k": 1}}': None,
    }
    parsed_df = parse_console_lines(
        make_lines_df(spark, [f"{LINE_PREFIX} {payload}" for payload in expected_codes])
    )
    assert_rows(
        parsed_df.filter("parsed").select("event_id", "code"),
        enumerate(expected_codes.values()),
    )


def test_parses_custom_line_format(spark):
    field_parsers = {"level": lambda text: text, "n": lambda text: text.try_cast("int")}
    parsed_df = parse_log_lines(
        make_lines_df(spark, ["WARN:3", "WARN:x"]),
        LineFormat(r"(\w+):(.*)", field_parsers),
    )
    assert_rows(
        parsed_df.select("level", "n", "parsed"),
        [("WARN", 3, True), (None, None, False)],
    )


def test_masks_apply_in_order_and_within_tokens(spark):
    lines_df = make_lines_df(
        spark,
        [f"{TIME} eth0 at 0x1F -2.5", "2024-02-02 10:00:00 eth12 at 0xa -7", None],
    )
    assert_rows(
        count_log_templates(lines_df), [("<TS> eth<NUM> at <HEX> -<NUM>", 2, 0)]
    )


@pytest.mark.parametrize("streaming", [False, True])
@pytest.mark.parametrize(
    "fmt, good, bad",
    [
        (
            "csv",
            f'1,,{TIME}," a,""b""",2,3',
            ["1,2", "1,2,,a,2,3,", "1,x,,a,2,3", "1,2,2024-01-01,a,2,3", "1,٧,,a,2,3"]
            + [f"1,2,,temp,{value},3" for value in ("72F", "3d", "0x1p3")],
        ),
        (
            "json",
            f'{{"code": 3, "event_id": 1, "ts": "{TIME}", "value": 2, '
            '"kind": " a,\\"b\\"", "x": []}',
            [
                '{"ts": 5}',
                '{"kind": 5}',
                '{"code": "3"}',
                "{} {}",
                "[{}]",
                "null",
                '{"code": 3',
            ],
        ),
    ],
)
def test_malformed_lines_are_kept_as_corrupt_records(
    spark, tmp_path, folder, fmt, good, bad, streaming
):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "upload").write_text("\n".join([good, *bad]), encoding="utf-8")
    logs_df = read_logs(
        spark, str(tmp_path / "logs"), EXPORT_RECORD, fmt, streaming=streaming
    )
    if streaming:
        sink = append_sink(logs_df, folder)
        catch_up([sink])
        logs_df = sink.read()
    assert_rows(
        logs_df,
        [
            (1, None, at(), ' a,"b"', 2.0, 3, None),
            *((*[None] * 6, line) for line in bad),
        ],
    )
    assert logs_df.select(CORRUPT_RECORD).dropna().count() == len(bad)


def test_parquet_logs_use_same_schema_as_text_formats(spark, tmp_path):
    spark.createDataFrame([(1, "fan")], ["event_id", "kind"]).write.parquet(
        str(tmp_path / "logs")
    )
    logs_df = read_logs(spark, str(tmp_path / "logs"), EXPORT_RECORD, "parquet")
    assert_rows(logs_df, [(1, None, None, "fan", None, None, None)])


def test_template_mining_masks_variable_tokens_and_keeps_constant_numbers(spark):
    tasks = ["alder", "beech", "cedar", "damson", "élan"]
    lines = [f"task {task} waited {n}.5 ms on ipv6" for task in tasks for n in range(4)]
    lines += [
        "moved alder after beech",
        "moved cedar after damson",
        "link up",
        "link down",
        "",
        None,
    ]
    lines += [
        "dump " + " ".join(f"0x{word:x}" for word in range(length))
        for length in (3, 4000)
    ]
    assert_rows(
        mine_templates(make_lines_df(spark, lines)).select("template", "n_lines"),
        [
            ("task <*> waited <*> ms on ipv6", 20),
            ("moved <*> after <*>", 2),
            ("dump <*>", 2),
            ("link up", 1),
            ("link down", 1),
            ("", 1),
        ],
    )


@pytest.mark.parametrize("fleet", ["sf0.01", "awkward"])
def test_mined_templates_cover_every_line(spark, fleet_dir, fleet):
    templates = JOBS["mined_log_templates"](spark, fleet_dir(fleet)).collect()
    patterns = [
        re.compile(re.escape(row.template).replace(r"<\*>", ".+?"), re.DOTALL)
        for row in templates
    ]
    lines = query(
        fleet_dir(fleet), "SELECT line FROM console_lines WHERE line NOTNULL"
    ).line
    assert sum(row.n_lines for row in templates) == len(lines) > 10 * len(templates)
    assert all(
        pattern.fullmatch(row.example) for pattern, row in zip(patterns, templates)
    )
    assert all(any(pattern.fullmatch(line) for pattern in patterns) for line in lines)
