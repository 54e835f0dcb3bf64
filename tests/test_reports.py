"""Tests for reports on small inputs with hand-computed expected results."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import functions as F

from faultcast.functions.clock import HOUR, MINUTE
from faultcast.operators import feeds, memory, patterns, reliability, root_cause, timing
from tests.support import assert_rows, at, make_feed_df


def make_errors_df(spark, timestamps):
    return make_feed_df(
        spark, "memory_errors", *({"device_id": 1, "ts": ts} for ts in timestamps)
    )


def test_merge_logs_breaks_ties_by_source_name_without_coalescing_fields(spark):
    first_df = spark.createDataFrame([(1, at(), 5.0)], ["event_id", "ts", "value"])
    second_df = spark.createDataFrame(
        [(1, at(), "riser")], ["event_id", "ts", "sensor"]
    )
    merged_df = feeds.merge_logs({"b": second_df, "a": first_df})
    assert_rows(merged_df.select("source", "value", "sensor"), [("a", 5.0, None)])


def test_inventory_join_keeps_unmatched_events(spark):
    events_df = make_feed_df(
        spark, "telemetry", *({"device_id": device} for device in (1, 2, None))
    )
    joined_df = feeds.join_inventory(
        events_df, make_feed_df(spark, "devices", {"device_id": 1})
    )
    assert_rows(
        joined_df.select("device_id", "in_inventory"),
        [(1, True), (2, False), (None, False)],
    )


def test_burst_gap_threshold_is_inclusive(spark):
    after_gap_ts = at(hours=12, microseconds=1)
    bursts_df = timing.detect_bursts(
        make_errors_df(spark, [at(), at(hours=6), after_gap_ts]), 6 * HOUR
    )
    assert_rows(
        bursts_df, [(1, at(), at(hours=6), 2), (1, after_gap_ts, after_gap_ts, 1)]
    )


def test_storm_window_spans_midnight_and_is_half_open(spark):
    timestamps = [at(1, seconds=-30)] * 2 + [
        at(1, seconds=30, microseconds=-1),
        at(1, seconds=30),
    ]
    storms_df = timing.detect_storms(make_errors_df(spark, timestamps), MINUTE, 3)
    assert_rows(storms_df, [(1, at().date(), 3, at(1, seconds=-30), 2)])


def test_escalation_error_counts_accumulate_across_time_blocks(spark):
    cells = [(1, 1)] * 5 + [(1, 2)] * 4 + [(2, 1), (3, 3)]
    rows = [
        dict(
            event_id=n,
            device_id=1,
            ts=at(minutes=20 * n),
            dimm=0,
            bank=0,
            row_id=row,
            col_id=col,
        )
        for n, (row, col) in enumerate(cells)
    ]
    escalations_df = memory.fault_mode_escalation(
        make_feed_df(spark, "memory_errors", *rows)
    )
    assert_rows(
        escalations_df.select("n_errors", "previous_mode", "mode"),
        [
            (1, None, "single"),
            (2, "single", "cell"),
            (6, "cell", "row"),
            (10, "row", "bank"),
        ],
    )


def test_censored_device_is_at_risk_on_its_last_day(spark):
    lifetimes_df = spark.createDataFrame(
        [("A", 2, True), ("A", 5, True), ("A", 2, False), ("A", 9, False)],
        [
            "model",
            "day",
            "failed",
        ],
    )
    survival_df = reliability.estimate_survival_curve(lifetimes_df, "model")
    assert_rows(
        survival_df.select("day", "survival"), [(2, 0.75), (5, 0.375), (9, 0.375)]
    )
    assert_rows(
        reliability.run_log_rank_test(lifetimes_df, "model"),
        [("A", 4, 2, 2.0, 0.0, None)],
    )


def test_sequence_mining_covers_entire_long_episode_and_prunes_infrequent_kinds(spark):
    event_kinds = ["fan", *(f"junk {n}" for n in range(3000)), "temp", "throttle"]
    rows = [(n, 1, at(minutes=29 * n), kind) for n, kind in enumerate(event_kinds)]
    rows += [
        (-n, 2, at(), kind)
        for n, kind in enumerate(["throttle", "temp", "fan"], start=1)
    ]
    events_df = spark.createDataFrame(rows, ["event_id", "device_id", "ts", "kind"])
    expected_pairs = [
        ("fan", "temp", None),
        ("fan", "throttle", None),
        ("temp", "throttle", None),
    ]
    assert_rows(
        patterns.mine_frequent_sequences(events_df, 30 * MINUTE, Fraction(1)),
        [
            (*pattern, 2, 1.0)
            for pattern in [*expected_pairs, ("fan", "temp", "throttle")]
        ],
    )


def test_injected_root_causes_rank_first(spark):
    devices = [
        dict(device_id=n, site=n % 2, observed_from=at(), observed_to=at(60))
        for n in range(40)
    ]
    background_events = [
        (device, at(day, hours=(device * 7 + day) % 24), kind)
        for device in range(40)
        for day, kind in zip(
            range(device % 5, 60, 5), ["power", "fan", "disk", "error"] * 3
        )
    ]
    power_events = [(2, at(20, hours=-hour), "POWER ") for hour in range(1, 9)]
    site_throttle_events = [
        (device, at(30, minutes=5), "throttle") for device in range(5, 40, 2)
    ]
    post_failure_events = [(4, at(40, hours=hour), "disk") for hour in range(1, 20)]
    events_df = spark.createDataFrame(
        background_events + power_events + site_throttle_events + post_failure_events,
        ["device_id", "ts", "kind"],
    )
    errors_df = make_errors_df(
        spark, [at(10, minutes=-minute) for minute in range(1, 600)]
    )
    failures = [
        dict(failure_id=n, device_id=n, ts=at(10 * n, minutes=30)) for n in (1, 2, 3, 4)
    ]

    signals_df = root_cause.extract_cause_signals(
        errors_df, [events_df.withColumn("value", F.lit(1.0))]
    )
    ranking_df = root_cause.rank_causes(
        make_feed_df(spark, "failures", *failures),
        signals_df,
        make_feed_df(spark, "devices", *devices),
    )
    top_causes_df = ranking_df.groupBy("failure_id").agg(
        F.min_by("cause", "cause_rank"), F.sum("confidence")
    )
    assert_rows(
        top_causes_df,
        [
            (1, "memory", 1.0),
            (2, "power", 1.0),
            (3, "cooling", 1.0),
            (4, "unexplained", 1.0),
        ],
    )
