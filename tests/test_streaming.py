"""Streaming tests that feed one batch at a time, restarting from the checkpoint after each."""

from __future__ import annotations

import itertools
import random
from pathlib import Path

import pytest

from faultcast.functions.clock import DAY, HOUR, WEEK
from faultcast.plans.catalog import JOBS, load_reference_sql
from faultcast.sources.schemas import TABLES
from faultcast.streaming import alarms, replay, tables, windows
from faultcast.streaming.sinks import append_sink
from faultcast.streaming.watermarks import create_end_marker
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    make_feed_df,
    apply_reference_cooldown,
    run_sql,
)


class FileStreamSource:
    """A Parquet directory used as the streaming source for one feed."""

    def __init__(self, session, folder, name):
        self.session = session
        self.name = name
        self.path = (folder / name).path
        (folder / name).make_folder()
        self.stream = session.readStream.schema(TABLES[name]).parquet(self.path)

    def put(self, *rows):
        """Append rows to the source, defaulting `received_at` to the event time."""
        rows = [{"received_at": row.get("ts") or row.get("t")} | row for row in rows]
        make_feed_df(self.session, self.name, *rows).write.mode("append").parquet(
            self.path
        )

    def send(self, sink, *rows):
        """Append rows, process all available input and return the sink's output."""
        self.put(*rows)
        replay.catch_up([sink])
        return sink.read()

    def close(self, sink):
        create_end_marker(self.stream).write.mode("append").parquet(self.path)
        return self.send(sink)


@pytest.fixture
def inbox(spark, folder):
    session = replay.create_stream_session(spark, replay.StateStoreConfig(partitions=2))
    return lambda name: FileStreamSource(session, folder / "inbox", name)


def event(event_id, ts, **overrides):
    return {"event_id": event_id, "device_id": 1, "ts": ts} | overrides


def score(day, **overrides):
    return {"device_id": 1, "t": at(day), "score": 0.9} | overrides


def test_bucket_counts_are_deduplicated_and_emitted_when_final(inbox, folder):
    telemetry = inbox("telemetry")
    sink = append_sink(
        windows.count_events_per_bucket(
            telemetry.stream, 6 * HOUR, ["error"], 6 * HOUR
        ),
        folder,
    )
    first_event = event(1, at(hours=5), kind="error")
    future_event = event(2, at(4000), received_at=at(hours=5))
    assert_rows(
        telemetry.send(sink, first_event, future_event, event(3, at(hours=11))), []
    )
    max_delay_event = event(4, at(hours=5), received_at=at(hours=11))
    assert_rows(
        telemetry.send(sink, first_event, max_delay_event, event(5, at(hours=13))),
        [(1, at(), 2, 1)],
    )
    assert telemetry.close(sink).count() == 3


def test_out_of_order_error_merges_two_bursts(inbox, folder):
    errors = inbox("memory_errors")
    sink = append_sink(windows.error_bursts(errors.stream, 6 * HOUR, 6 * HOUR), folder)
    assert_rows(errors.send(sink, event(1, at()), event(2, at(hours=12))), [])
    late_error = event(3, at(hours=6), received_at=at(hours=12))
    assert_rows(
        errors.send(sink, late_error, event(4, at(2))), [(1, at(), at(hours=12), 3)]
    )


def test_cooldown_orders_late_alarms_by_event_time(inbox, folder):
    scores = inbox("risk_scores")
    sink = alarms.build_cooldown_alarm_sink(
        scores.stream, folder, 0.5, 3 * DAY, 2 * DAY
    )
    assert_rows(scores.send(sink, score(2)), [])
    assert_rows(
        scores.send(sink, score(0, received_at=at(2)), score(6)), [(1, at(0), 0.9)]
    )
    scores.send(sink, score(4, received_at=at(6)), score(7), score(7))
    assert_rows(scores.close(sink), [(1, at(day), 0.9) for day in (0, 4, 7)])


def test_suppression_with_cooldown_shorter_than_max_delay(spark, folder):
    rng = random.Random(5)
    raw_alarms = {
        (rng.randrange(3), at(hours=rng.randrange(200)), 0.9) for _ in range(400)
    }
    rows = [(*alarm, alarm[1] + rng.randrange(49) * HOUR) for alarm in raw_alarms]

    def build_sinks(risk_scores):
        return [
            alarms.build_cooldown_alarm_sink(
                risk_scores, folder / "alarms", 0.5, 5 * HOUR, 2 * DAY
            )
        ]

    feeds = {"risk_scores": spark.createDataFrame(rows, TABLES["risk_scores"])}
    (emitted_df,) = replay.replay(feeds, build_sinks, folder, deliveries=6)
    assert_rows(emitted_df, apply_reference_cooldown(raw_alarms, 5 * HOUR))


def test_false_alarm_is_emitted_only_after_max_ticket_delay(inbox, folder):
    scores = inbox("risk_scores")
    tickets = inbox("failures")
    alarms_df = alarms.raise_alarms(scores.stream, 0.5, 2 * DAY)
    sink = append_sink(
        alarms.join_alarm_outcomes(alarms_df, tickets.stream, 10 * DAY), folder
    )

    def send_ticket(day, device_id, ts):
        scores.put(score(day, device_id=3))
        ticket = dict(failure_id=day, device_id=device_id, ts=ts, received_at=at(day))
        return tickets.send(sink, ticket)

    scores.put(score(0), score(0, device_id=2))
    assert_rows(send_ticket(16, 9, at(16)), [])
    true_positive = (1, at(0), 17, 0.9, 168.0)
    assert_rows(send_ticket(17, 1, at(7)), [true_positive])
    assert_rows(
        send_ticket(18, 9, at(18)), [true_positive, (2, at(0), None, 0.9, None)]
    )


def test_silent_device_is_reported_while_inactive_and_updated_on_recovery(
    inbox, folder
):
    telemetry = inbox("telemetry")
    sink = tables.build_silent_device_sink(telemetry.stream, folder, WEEK, 6 * HOUR)
    assert_rows(telemetry.send(sink, event(1, at(0)), event(2, at(7), device_id=2)), [])
    assert_rows(telemetry.send(sink, event(3, at(8), device_id=2)), [(1, at(0), None)])
    assert_rows(telemetry.send(sink, event(4, at(9))), [(1, at(0), at(9))])


def test_device_status_ignores_stale_and_future_dated_events(inbox, folder):
    telemetry = inbox("telemetry")
    sink = tables.build_device_status_sink(telemetry.stream, folder)
    telemetry.send(sink, event(1, at(5), kind="fan"), event(2, at(5), kind="temp"))
    incoming_events = [
        event(3, at(4), kind="fan"),
        event(4, at(99), kind="fan"),
        event(5, at(5), kind="temp"),
    ]
    status_df = telemetry.send(
        sink, *(row | {"received_at": at(6)} for row in incoming_events)
    )
    assert_rows(status_df.select("kind", "event_id"), [("fan", 1), ("temp", 5)])


def test_duplicate_error_does_not_escalate_fault_mode(inbox, folder):
    errors = inbox("memory_errors")
    sink = tables.fault_modes(errors.stream, folder)
    error = event(1, at(5), dimm=0, bank=0, row_id=1, col_id=1)
    for _ in range(2):
        assert_rows(errors.send(sink, error), [(1, 0, 0, "single", at(5), at(5))])
    late_error = error | {
        "event_id": 2,
        "ts": at(-9000),
        "col_id": 2,
        "received_at": at(6),
    }
    assert_rows(errors.send(sink, late_error), [(1, 0, 0, "row", at(-9000), at(5))])


@pytest.mark.parametrize(
    "name", ["live_fleet_monitor", "stream_log_ingest", "stream_device_status"]
)
def test_multi_batch_replay_recovers_from_crash_before_commit(
    spark, fleet_dir, folder, monkeypatch, name
):
    data_dir = fleet_dir("awkward")
    original_catch_up = replay.catch_up
    call_counter = itertools.count(1)

    def crash_on_second_batch(sinks):
        original_catch_up(sinks)
        if next(call_counter) == 2:
            # Delete the commit file so the batch reruns even though its output is already written.
            for commit_file in Path(folder.path).glob("*/checkpoint/commits/*1*"):
                commit_file.unlink()
            raise InterruptedError

    monkeypatch.setattr(replay, "catch_up", crash_on_second_batch)
    with pytest.raises(InterruptedError):
        JOBS[name](spark, data_dir, deliveries=5, output_dir=folder.path)
    resumed_df = JOBS[name](spark, data_dir, deliveries=5, output_dir=folder.path)
    assert_same_table(resumed_df, run_sql(data_dir, load_reference_sql()[name]))


def test_replay_rejects_different_input_for_same_output_dir(spark, fleet_dir, folder):
    JOBS["stream_device_status"](spark, fleet_dir("empty"), output_dir=folder.path)
    with pytest.raises(ValueError, match="other rows"):
        JOBS["stream_device_status"](
            spark, fleet_dir("awkward"), output_dir=folder.path
        )


def test_log_store_keeps_late_lines_when_lateness_is_unbounded(inbox, folder):
    lines = inbox("log_lines")
    sink = tables.build_log_store_sink(lines.stream, folder, disorder=None)
    lines.send(sink, {"event_id": 1, "line": "new", "received_at": at(50)})
    stored_df = lines.send(
        sink, *[{"event_id": 2, "line": "old", "received_at": at(0)}] * 2
    )
    assert_rows(stored_df.select("parsed", "line"), [(False, "new"), (False, "old")])
