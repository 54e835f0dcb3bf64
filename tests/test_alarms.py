"""Tests for rule scoring, top-k ranking and alarm suppression."""

from __future__ import annotations

import random

import pytest

from faultcast.functions.clock import DAY, HOUR, MINUTE
from faultcast.operators.alarms import add_rule_scores, suppress_alarms, top_risk
from tests.support import assert_rows, at, apply_reference_cooldown

SCORES_SCHEMA = "device_id bigint, t timestamp, score double"


def test_null_values_do_not_trigger_rules(spark):
    features_df = spark.createDataFrame(
        [(3, None), (2, 70.0), (None, None)], "errors int, temp double"
    )
    scored_df = add_rule_scores(features_df, {"errors": 3, "temp": 70})
    assert_rows(scored_df, [(3, None, 0.5), (2, 70.0, 0.5), (None, None, 0.0)])


def test_top_k_ignores_duplicate_rows(spark):
    scores = [(5, at(), 0.9)] * 200 + [(2, at(), 0.5), (1, at(), 0.5), (3, at(), 0.1)]
    assert_rows(
        top_risk(spark.createDataFrame(scores, SCORES_SCHEMA), 2),
        [(at(), 1, 5, 0.9), (at(), 2, 1, 0.5)],
    )


def test_suppressed_alarms_do_not_extend_cooldown(spark):
    alarms = spark.createDataFrame(
        [(1, at(day), day / 10) for day in (0, 2, 4, 6, 7)], SCORES_SCHEMA
    )
    assert_rows(
        suppress_alarms(alarms, 3 * DAY), [(1, at(day), day / 10) for day in (0, 4, 7)]
    )


@pytest.mark.parametrize("slot", [MINUTE, 7 * MINUTE, 2 * HOUR])
def test_suppression_matches_reference_at_any_density_and_is_idempotent(spark, slot):
    rng = random.Random(3)
    alarms = [
        (device, at(seconds=10 * tick), rng.random())
        for device, n_alarms in enumerate([1, 20, 300, 6000])
        for tick in rng.sample(range(-4000, 4000), n_alarms)
    ]
    retained_df = suppress_alarms(
        spark.createDataFrame(alarms, SCORES_SCHEMA), HOUR, slot=slot
    )
    assert_rows(retained_df, apply_reference_cooldown(alarms, HOUR))
    assert_rows(
        suppress_alarms(retained_df, HOUR, slot=slot),
        apply_reference_cooldown(alarms, HOUR),
    )
