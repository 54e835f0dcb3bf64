"""Job tests on small fleets, with expected rows computed by hand independently of any SQL."""

from __future__ import annotations

import pytest

from faultcast.plans.catalog import JOBS
from tests.support import assert_rows, at, write_fleet


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_fleet(tmp_path, **tables)
    )


def devices(*device_ids, **overrides):
    defaults = dict(model="A", site=1, observed_from=at(), observed_to=at(60))
    return [defaults | {"device_id": device_id} | overrides for device_id in device_ids]


def make_sequential_rows(id_column, columns, *rows):
    """Build row dicts from tuples, with IDs starting at 1 and `received_at` defaulting to `ts`."""
    records = (dict(zip(columns.split(), row)) for row in rows)
    return [
        {id_column: n, "received_at": row["ts"]} | row
        for n, row in enumerate(records, 1)
    ]


def failures(*rows):
    return make_sequential_rows("failure_id", "device_id ts", *rows)


def errors(*rows):
    return make_sequential_rows(
        "event_id", "device_id ts dimm bank row_id col_id", *rows
    )


def make_telemetry_rows(*rows):
    return make_sequential_rows("event_id", "device_id ts kind code value", *rows)


def repairs(*rows):
    return make_sequential_rows(
        "repair_id", "device_id ts action dimm received_at", *rows
    )


def scores(*rows):
    return [dict(device_id=n, t=t, score=score, received_at=t) for n, t, score in rows]


# Devices 1 and 2 fail just inside an alarm's prediction window, and devices 3 and 4 just outside
# it. Device 5 fails without an alarm and has a duplicate ticket.
EDGE_CASE_INPUTS = dict(
    devices=devices(1, 2, 3, 4, 5),
    risk_scores=scores(
        *((n, at(7), risk) for n, risk in enumerate([0.9, 0.5, 0.7, 0.5, 0.2], 1))
    ),
    failures=failures(
        (1, at(7, hours=1)),
        (2, at(7, hours=169, microseconds=-1)),
        (3, at(7, hours=1, microseconds=-1)),
        (4, at(7, hours=169)),
        *[(5, at(9))] * 2,
    ),
)


def test_alarm_metrics(run):
    assert_rows(
        run("alarm_metrics", **EDGE_CASE_INPUTS), [(4, 2, 3, 2, 0.5, 2 / 3, 85.0)]
    )


def test_warning_time_profile(run):
    longer_lead_rows = [(hours, 3, 1, 1 / 3) for hours in (6, 24, 48, 96)]
    assert_rows(
        run("warning_time_profile", **EDGE_CASE_INPUTS),
        [(1, 3, 2, 2 / 3), *longer_lead_rows],
    )


def test_precision_recall_curve(run):
    assert_rows(
        run("precision_recall_curve", **EDGE_CASE_INPUTS),
        [
            (0.9, 1, 0, 2, 1.0, 1 / 3, 0.5, False),
            (0.7, 1, 1, 2, 0.5, 1 / 3, 0.4, False),
            (0.5, 2, 2, 1, 0.5, 2 / 3, 4 / 7, False),
            (0.2, 3, 2, 0, 0.6, 1.0, 0.75, True),
        ],
    )


def test_ranking_quality(run):
    expected = ("A", at(7).date(), 3, 2, 2.5 / 6, (1 + 2 / 4 + 3 / 5) / 3)
    assert_rows(run("ranking_quality", **EDGE_CASE_INPUTS), [expected])


def test_predictor_rule_agreement(run):
    error_rows = errors(*((n, at(day)) for n in (1, 5) for day in (4, 5, 6)))
    assert_rows(
        run("predictor_rule_agreement", **EDGE_CASE_INPUTS, memory_errors=error_rows),
        [(True, True, 1, 1, 1.0), (True, False, 1, 1, 1.0), (False, True, 3, 1, 1 / 3)],
    )


def test_inspection_budget_yield(run):
    fleet = dict(
        devices=devices(*range(21)),
        risk_scores=scores(
            *((n, at(7), 0.5) for n in range(21)), (9, at(7, hours=6), 0.9)
        ),
        failures=failures((1, at(8)), (2, at(8)), (3, at(8)), (9, at(8))),
    )
    expected = [
        (1, 1, 0, 4, 0.0, 0.0),
        (5, 2, 1, 4, 0.5, 0.25),
        (10, 3, 2, 4, 2 / 3, 0.5),
    ]
    assert_rows(
        run("inspection_budget_yield", **fleet), [(at(7), *row) for row in expected]
    )


def test_alarm_policy_sweep(run):
    fleet = dict(
        devices=devices(1),
        risk_scores=scores(
            (1, at(0), 0.4), (1, at(2), 0.6), (1, at(4), 0.6), (1, at(5), 0.8)
        ),
        failures=failures((1, at(10))),
    )
    by_threshold = {
        0.3: [(4, 2), (2, 1), (1, 0)],
        0.5: [(3, 2), (2, 1), (1, 0)],
        0.7: [(1, 1)] * 3,
    }
    assert_rows(
        run("alarm_policy_sweep", **fleet),
        [
            (
                threshold,
                cooldown_days,
                n_alarms,
                tp,
                min(tp, 1),
                tp / n_alarms,
                float(tp > 0),
            )
            for threshold, outcomes in by_threshold.items()
            for cooldown_days, (n_alarms, tp) in zip((1, 3, 7), outcomes)
        ],
    )


def test_fault_modes(run):
    cells_by_bank = [
        [(1, 1)],
        [(1, 1), (1, 1)],
        [(1, 1), (1, 2)],
        [(1, 1), (2, 1)],
        [(1, 1), (2, 2)],
    ]
    error_rows = errors(
        *(
            (1, at(), 0, bank, *cell)
            for bank, cells in enumerate(cells_by_bank)
            for cell in cells
        ),
        (1, at(30), 0, 0, 9, 9),
    )
    expected_by_bank = [
        (1, 1, 1, 1, "single"),
        (2, 1, 1, 1, "cell"),
        (2, 1, 2, 2, "row"),
    ]
    expected_by_bank += [(2, 2, 1, 2, "column"), (2, 2, 2, 2, "bank")]
    assert_rows(
        run("fault_modes", memory_errors=[*error_rows, error_rows[0]]),
        [(1, 0, bank, *summary) for bank, summary in enumerate(expected_by_bank)],
    )


def test_fault_persistence(run):
    days_by_row = {1: [0], 2: [0, 0.9], 3: [0, 0, 1], 4: [0, 5]}
    error_rows = errors(
        *(
            (1, at(day), 0, 0, row, 0)
            for row, days in days_by_row.items()
            for day in days
        )
    )
    assert_rows(
        run("fault_persistence", devices=devices(1), memory_errors=error_rows),
        [
            ("A", kind, 1, cells, n, n / 8)
            for kind, cells, n in (("one_off", 1, 1), ("brief", 1, 2))
        ]
        + [("A", "lasting", 1, 2, 5, 5 / 8)],
    )


def test_failure_precursors(run):
    error_rows = errors(
        (1, at(3, microseconds=-1), 9),
        (1, at(3), 5),
        (1, at(9), 4),
        (1, at(10, hours=-1), None),
        (1, at(10), 5),
    )
    failure_rows = failures((1, at(10)), (2, at(10)))
    assert_rows(
        run("failure_precursors", memory_errors=error_rows, failures=failure_rows),
        [
            (1, at(10), 1, 1, 2, 3, at(3), at(10, hours=-1), 4),
            (2, at(10), 2, 0, 0, 0, *[None] * 3),
        ],
    )


def test_repair_outcomes(run):
    prior_errors = [(1, at(3)), (2, at(9))] * 10
    fleet = dict(
        devices=devices(1, 2, 3) + devices(4, observed_to=at(16)),
        failures=failures(*((n, at(10)) for n in (1, 2, 3, 4))),
        memory_errors=errors(
            *prior_errors, (1, at(10)), (1, at(17)), (2, at(16)), (2, at(16))
        ),
    )
    outcomes = [
        (10, 1, "cured"),
        (10, 2, "persisting"),
        (0, 0, "unrelated"),
        (0, 0, None),
    ]
    expected = [(n, at(10), n, *outcome) for n, outcome in enumerate(outcomes, 1)]
    assert_rows(run("repair_outcomes", **fleet), expected)


def test_failure_code_rules(run):
    codes = {n: [9, 10] if n < 5 else [9, 20 + n] for n in range(10)}
    fleet = dict(
        devices=devices(*codes),
        telemetry=make_telemetry_rows(
            *((n, at(5.5), "fan", code) for n in codes for code in codes[n] * 2)
        ),
        failures=failures((0, at(6, hours=1)), (1, at(8)), (2, at(6))),
    )
    assert_rows(
        run("failure_code_rules", **fleet),
        [("9", 10, 2, 0.2, 1.0), ("10", 5, 2, 0.4, 2.0), ("9,10", 5, 2, 0.4, 2.0)],
    )


def test_site_incidents(run):
    devices_by_hour = {0: (1, 2, 3), 1: (2, 3, 4), 2: (1, 1, 2), 3: (1, 2, 3)}
    fleet = dict(
        devices=devices(1, 2, 3, 4, 5),
        telemetry=make_telemetry_rows(
            *(
                (n, at(hours=h), "fan")
                for h, ids in devices_by_hour.items()
                for n in ids
            )
        ),
        failures=failures((5, at(hours=1)), (1, at(hours=4))),
    )
    assert_rows(
        run("site_incidents", **fleet),
        [
            (1, "fan", at(), at(hours=2), 4, 1),
            (1, "fan", at(hours=3), at(hours=4), 3, 0),
        ],
    )


def test_failure_rates_include_grand_total_for_empty_fleet(run):
    assert_rows(run("fleet_failure_rates"), [(3, None, None, 0, 0, 0, 0.0, None)])


def make_root_cause_inputs():
    """Build a fleet in which three failed devices show different symptoms.

    Device 1 reports disk events only in synthetic console logs, device 2 overheats, and device 3
    stays below the overheating threshold.
    """
    timestamps = [at(20, hours=-hour) for hour in range(1, 9)]
    lines = [
        f'{ts:%Y-%m-%d %H:%M:%S.%f} dev-1 disk value=1.00 {{"k": 1}}'
        for ts in timestamps
    ]
    readings = [
        (n, ts, "temp", 0, value)
        for n, value in ((2, 95.0), (3, 60.0))
        for ts in timestamps
    ]
    return dict(
        devices=devices(*range(20)),
        failures=failures(*((n, at(20)) for n in (1, 2, 3, 2))),
        log_lines=make_sequential_rows("event_id", "ts line", *zip(timestamps, lines)),
        telemetry=make_telemetry_rows(*readings),
    )


def test_root_cause_is_detected_from_console_logs_or_high_temperature_alone(run):
    ranking_df = run("incident_root_cause_ranking", **make_root_cause_inputs())
    assert_rows(
        ranking_df.filter("cause_rank = 1").select("device_id", "cause"),
        [(1, "storage"), (2, "cooling"), (3, "unexplained")],
    )


def test_root_cause_agreement_uses_latest_finding_across_duplicate_tickets(run):
    entries = [
        (2, "memory"),
        (4, "Cooling"),
        (4, None),
        (3, "cooling"),
        (99, "power"),
        (None, "x"),
    ]
    findings = [
        dict(finding_id=n, failure_id=failure_id, cause=cause)
        for n, (failure_id, cause) in enumerate(entries)
    ]
    assert_rows(
        run(
            "root_cause_agreement",
            **make_root_cause_inputs(),
            failure_findings=findings,
        ),
        [("cooling", "cooling", 1, 0.5), ("cooling", "unexplained", 1, 0.5)],
    )


def test_site_wide_power_dips_are_excluded_from_device_counts(run):
    dips = [
        (1, at(1)),
        (2, at(1)),
        (3, at(1, seconds=59)),
        (1, at(2)),
        (1, at(2.5)),
        (2, at(2)),
    ]
    fleet = dict(
        devices=devices(1, 2, 3, 4, observed_to=at(10, hours=1)),
        power_events=make_sequential_rows(
            "event_id", "device_id ts", *dips, (2, at(2, seconds=5))
        ),
        failures=failures((1, at(5))),
    )
    expected = [(0, 2, 0, 0.0), (1, 1, 0, 0.0), (2, 1, 1, 1.0)]
    assert_rows(run("power_dip_failure_risk", **fleet), expected)


def test_late_arriving_module_replacement_reassigns_historical_errors(run):
    replacements = repairs(
        (1, at(20), "replace_module", 0), (1, at(2), "replace_module", 0, at(30))
    )
    error_rows = errors(*((1, at(day), 0) for day in (1, 2, 3, 40)))
    assert_rows(
        run("module_service_history", repairs=replacements, memory_errors=error_rows),
        [
            (1, 0, 1, None, at(2), 1, at(1), at(1)),
            (1, 0, 2, at(2), at(20), 2, at(2), at(3)),
            (1, 0, 3, at(20), None, 1, at(40), at(40)),
        ],
    )


def test_availability_merges_overlapping_but_not_adjacent_outages(run):
    fleet = dict(
        devices=devices(1, 2, observed_to=at(14)),
        failures=failures((1, at(1)), (1, at(1.5)), (1, at(2)), (2, at(6))),
        repairs=repairs((1, at(2), "restart")),
        telemetry=make_telemetry_rows((1, at(6), "reboot")),
    )
    assert_rows(
        run("fleet_availability", **fleet),
        [
            (1, at(0).date(), 336.0, 144.0, 1 - 144 / 336, 3, 104.0, 1),
            (1, at(7).date(), 336.0, 168.0, 0.5, 0, None, 1),
        ],
    )


def test_preventive_repair_effect_is_stratified_by_error_band(run):
    fleet = dict(
        devices=devices(*range(1, 8), observed_to=at(10, hours=1)),
        repairs=repairs((1, at(2), "restart"), (6, at(2.5), "restart")),
        memory_errors=errors((6, at(1)), (2, at(2)), *[(7, at(1))] * 3),
        failures=failures((1, at(5)), (2, at(5)), (6, at(5))),
    )
    assert_rows(run("preventive_repair_effect", **fleet), [("A", 2, 1, 1, 0.25, 4.0)])


def test_new_slice_contributes_only_mix_effect(run):
    new_devices = devices(2, site=2, observed_from=at(7), observed_to=at(14))
    fleet = dict(
        devices=devices(1, observed_to=at(14)) + new_devices,
        memory_errors=errors((1, at(8)), *((2, at(day)) for day in range(7, 14))),
    )
    assert_rows(
        run("error_shift_drivers", **fleet),
        [
            (at(7).date(), "A", 1, 1 / 7, 0.0, 0.75 / 7, -0.25 / 7),
            (at(7).date(), "A", 2, 1.0, 1.0, 0.0, 0.5),
        ],
    )
