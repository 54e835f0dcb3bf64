"""A small random fleet dataset that covers edge cases. All rows and log lines are synthetic.

Timestamps cluster on whole hours plus or minus one microsecond, delays fall on the lateness
thresholds, values tie, and every nullable column contains some nulls. The data is skewed: one
device accounts for a third of each feed.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from tests.support import at

HOT_DEVICE = 7
_DEVICE_IDS = [-3, *range(40), 2**62]
_KINDS = ["temp"] * 4 + [
    "error",
    "error",
    "kernel",
    "throttle",
    "reboot",
    "fan",
    "TEMP",
    "fan ",
]
_MICROSECOND = timedelta(microseconds=1)
_IMPLAUSIBLE_TIMESTAMPS = [
    datetime(year, 12, 31, 23, tzinfo=timezone.utc) for year in (1969, 2036)
]


class _FleetRandom(random.Random):
    def or_null(self, value: object) -> object:
        return None if self.random() < 0.04 else value

    def device(self) -> int:
        return (
            HOT_DEVICE
            if self.random() < 1 / 3
            else self.choice([*_DEVICE_IDS, 99, 100])
        )

    def instant(self) -> datetime:
        # The range includes 10 March, the DST transition in the test session's time zone.
        day = self.choice(
            [self.randrange(-2, 78), self.choice([9, 13, 14, 30, 37, 38, 39, 69])]
        )
        hour = self.choice([0, 0, 1, 6, 12, 18, self.randrange(24)])
        offset_micros = self.choice(
            [0, 0, 0, 1, -1, 60_000_000, 1_800_000_000, self.randrange(90_000_000)]
        )
        return at(day, hours=hour) + offset_micros * _MICROSECOND

    def delay(self, limit: timedelta) -> timedelta:
        typical_delays = [timedelta(seconds=self.randrange(1, 600))] * 6
        return self.choice(
            [
                *typical_delays,
                timedelta(0),
                -_MICROSECOND,
                limit,
                limit + _MICROSECOND,
                9 * limit,
            ]
        )

    def event(self, event_id: int) -> dict[str, object]:
        ts = self.instant()
        return {
            "event_id": event_id,
            "device_id": self.or_null(self.device()),
            "ts": self.or_null(
                self.choice(_IMPLAUSIBLE_TIMESTAMPS) if self.random() < 0.01 else ts
            ),
            "received_at": ts + self.delay(timedelta(hours=6)),
        }

    def reading(self, event_id: int) -> dict[str, object]:
        typical_values = [float(self.randrange(40, 90))] * 12
        value = self.choice(
            [*typical_values, 70.0, 0.0, 150.0, -127.0, float("nan"), float("inf")]
        )
        return self.event(event_id) | {
            "kind": self.or_null(self.choice(_KINDS)),
            "value": self.or_null(value),
            "code": self.or_null(
                self.choice([-1, 2, 9, 10, 11, 100, self.randrange(1000)])
            ),
        }

    def redeliver(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * 30


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every fleet table, keyed by table name."""
    rng = _FleetRandom(seed)
    return {
        "devices": [_make_device(rng, device_id) for device_id in _DEVICE_IDS],
        "memory_errors": rng.redeliver(
            [_make_error(rng, event_id) for event_id in range(3000)]
        ),
        "telemetry": rng.redeliver([rng.reading(event_id) for event_id in range(3000)]),
        "controller_events": rng.redeliver(
            [_make_controller_event(rng) for _ in range(500)]
        ),
        "log_lines": rng.redeliver(
            [_make_log_line(rng, event_id) for event_id in range(2900, 4000)]
        ),
        "export_lines": [_make_export_line(rng, line_id) for line_id in range(600)],
        "failures": [_make_ticket(rng, failure_id) for failure_id in range(150)],
        "risk_scores": rng.redeliver(_make_scores(rng)),
        "events": rng.redeliver([_make_user_event(rng) for _ in range(1500)]),
        "customer": [
            {"c_custkey": key, "c_mktsegment": rng.or_null(rng.choice("AB"))}
            for key in range(120)
        ],
        "repairs": rng.redeliver(
            [_make_repair(rng, repair_id) for repair_id in range(400)]
        ),
        "power_events": rng.redeliver(
            [rng.event(event_id) for event_id in range(1500)]
        ),
    }


def _make_device(rng: _FleetRandom, device_id: int) -> dict[str, object]:
    if device_id == HOT_DEVICE:
        return dict(
            device_id=device_id,
            model="A",
            site=1,
            observed_from=at(),
            observed_to=at(77),
        )
    return {
        "device_id": device_id,
        "model": rng.choice(["A", "A", "A", "a", "B ", "Vö", None]),
        "site": rng.choice([1, 1, 1, 2, 3, None]),
        "observed_from": rng.or_null(
            rng.choice([at(), at(), at(-5, hours=7), rng.instant()])
        ),
        "observed_to": rng.or_null(
            rng.choice([at(60), at(77, hours=1), at(77), rng.instant()])
        ),
    }


def _make_error(rng: _FleetRandom, event_id: int) -> dict[str, object]:
    grid_size = rng.choice([2, 2, 200])
    cardinalities = {"dimm": 2, "bank": 2, "row_id": grid_size, "col_id": grid_size}
    return rng.event(event_id) | {
        column: rng.or_null(rng.randrange(size))
        for column, size in cardinalities.items()
    }


def _make_controller_event(rng: _FleetRandom) -> dict[str, object]:
    sensor = rng.choice([None, "", "riser", "Lüfter"])
    return rng.reading(rng.randrange(2800, 3100)) | {"sensor": sensor}


def _make_ticket(rng: _FleetRandom, failure_id: int) -> dict[str, object]:
    ts = rng.instant()
    return {
        "failure_id": failure_id,
        "device_id": rng.or_null(rng.device()),
        "ts": rng.or_null(ts),
        "received_at": ts + rng.delay(timedelta(days=10)),
    }


def _make_repair(rng: _FleetRandom, repair_id: int) -> dict[str, object]:
    actions = ["replace_module"] * 3 + [
        "restart",
        "REPLACE_MODULE",
        "replace_module ",
        None,
    ]
    return _make_ticket(rng, rng.choice([None, 1])) | {
        "repair_id": repair_id,
        "action": rng.choice(actions),
        "dimm": rng.or_null(rng.randrange(3)),
    }


def _make_scores(rng: _FleetRandom) -> list[dict]:
    edge_case_scores = [None, float("nan"), float("inf"), -0.25, 1.5]
    return [
        {
            "device_id": device_id,
            "t": t,
            "score": rng.choice(
                [*edge_case_scores, *[rng.randrange(11) / 10] * 30, rng.random()]
            ),
            "received_at": t + rng.delay(timedelta(hours=48)),
        }
        for device_id, t in sorted({(rng.device(), rng.instant()) for _ in range(4000)})
    ]


def _make_log_line(rng: _FleetRandom, event_id: int) -> dict[str, object]:
    ts = rng.instant()
    payloads = ['{"k": 7, "msg": "slot 0x1F at 3.5"}'] * 8 + [
        '{"msg": "探头 1"}',
        '{"k": "7"}',
    ]
    payloads += [
        '{"k": 2147483648}',
        '{"k": 1.0}',
        '{"k": }',
        '{"k": -3} {"k": 4}',
        "{}",
    ]
    line = f"{ts:%Y-%m-%d %H:%M:%S.%f} dev-{rng.device()} {rng.choice(_KINDS)} "
    line += f"value={rng.choice(['1.50', '-0.25'])} {rng.choice(payloads)}"
    malformed = [
        None,
        "",
        " " + line,
        line + "\n",
        line[:40],
        line.replace("-01-", "-13-"),
    ]
    malformed += [line.replace("dev-", "dev-" + "9" * 19), line.replace("{", "{\r")]
    return {
        "event_id": event_id,
        "line": rng.choice([*malformed, *[line] * 60]),
        "received_at": ts,
    }


def _make_export_line(rng: _FleetRandom, line_id: int) -> dict[str, object]:
    record = {
        "event_id": rng.or_null(rng.randrange(400)),
        "device_id": rng.or_null(
            rng.choice([rng.device()] * 20 + ["unknown", 1.5, 2**63])
        ),
        "ts": rng.or_null(
            rng.choice([f"{rng.instant():%Y-%m-%d %H:%M:%S.%f}"] * 20 + [5, "today"])
        ),
        "kind": rng.or_null(rng.choice([*_KINDS, 'fan, "rear"', "Lüfter\\"])),
        "value": rng.or_null(rng.choice([1.5, -2, 1e30] * 7 + ["n/a"])),
        "code": rng.or_null(rng.choice([3] * 20 + [2**31])),
    }
    fmt = rng.choice(["csv", "json"] * 20 + ["xml"])
    if fmt == "json":
        line = json.dumps(
            record | rng.choice([{}, {"agent": {"notes": [1]}}]), ensure_ascii=False
        )
    else:
        fields = ["" if value is None else str(value) for value in record.values()]
        line = ",".join(
            '"' + text.replace('"', '""') + '"' if "," in text else text
            for text in fields
        )
    malformed = [
        None,
        "",
        " \t",
        line[:9],
        line + ",7",
        line + "\n" + line,
        f"[{line}]",
        "null",
    ]
    return {
        "line_id": line_id,
        "fmt": fmt,
        "line": rng.choice([*malformed, *[line] * 60]),
    }


def _make_user_event(rng: _FleetRandom) -> dict[str, object]:
    event = rng.event(rng.randrange(1000))
    return event | {
        "user_id": rng.or_null(rng.randrange(30)),
        "event_type": rng.choice(["error"] * 5 + ["view", "Error", None]),
        "value": rng.choice(
            [1.0, 149.99] * 8 + [150.0, float("inf"), float("nan"), None]
        ),
        "props": rng.choice(["{}", None]),
    }
