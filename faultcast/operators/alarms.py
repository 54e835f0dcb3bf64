"""Rule-based scoring, risk ranking and alarm suppression."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.clock import MINUTE, to_micros
from faultcast.functions.numbers import sum_columns, floor_div
from faultcast.operators.relational import top_k_per_group

_CHAIN_STEP_COLUMNS = ("_first", "_starts", "_at", "_due")


def add_rule_scores(samples: DataFrame, rules: Mapping[str, float]) -> DataFrame:
    """Add ``score``, the fraction of ``column >= threshold`` rules met. Nulls never meet a rule."""
    n_met = sum_columns(
        F.when(F.col(column) >= threshold, 1).otherwise(0)
        for column, threshold in rules.items()
    )
    return samples.withColumn("score", n_met / len(rules))


def top_risk(
    scores: DataFrame, k: int, *, key: str = "device_id", time: str = "t"
) -> DataFrame:
    """Return the top ``k`` scores per timestamp with a ``risk_rank``; ties go to the lower key.

    Rows are deduplicated. Each partition is first reduced to its local top ``k``, so the
    remaining rows are never shuffled.
    """
    order = [F.desc("score"), key]
    local_rank = F.dense_rank().over(Window.partitionBy("task", time).orderBy(*order))
    local_top_k = (
        scores.withColumn("task", F.spark_partition_id())
        .withColumn("place", local_rank)
        .filter(F.col("place") <= k)
        .select(time, key, "score")
        .distinct()
    )
    ranked = top_k_per_group(local_top_k, [time], order, k, "risk_rank")
    return ranked.select(time, "risk_rank", key, "score")


def suppress_alarms(
    alarms: DataFrame,
    cooldown: timedelta | Column,
    *,
    keys: Sequence[str] = ("device_id",),
    time: str = "t",
    slot: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Keep the first alarm per key, then each alarm at least ``cooldown`` after the last one kept.

    Alarms must be unique by key and time. If ``cooldown`` is a column, it must be in microseconds
    and constant per key.

    Suppression is sequential, so a parallel pass first prunes the alarms of hot keys. Time is
    bucketed into cooldown-length periods, and each period into slots. The next retained alarm is
    always either in the same slot of the next period or the first in its slot. The first pass
    therefore partitions by key and slot index, follows the chains from each slot's first alarm,
    and drops unreachable alarms. The number remaining is bounded by the time span, and a second
    pass per key makes the final selection. Both passes run in linear time and stream through
    sorted rows, so a key's full history is never held in memory.
    """
    cooldown_micros = (
        F.lit(to_micros(cooldown)) if isinstance(cooldown, timedelta) else cooldown
    )
    time_micros = F.unix_micros(time)
    bucketed = alarms.withColumns(
        {
            "_at": time_micros,
            "_due": time_micros + cooldown_micros,
            "_slot": floor_div(F.pmod(time_micros, cooldown_micros), to_micros(slot)),
            "_period": floor_div(time_micros, cooldown_micros),
        }
    )
    reachable = _traverse_alarm_chains(
        bucketed, [*keys, "_slot"], restart_on=F.col("_period")
    )
    return _traverse_alarm_chains(reachable, keys, restart_on=F.lit(0)).select(
        *alarms.columns
    )


def _traverse_alarm_chains(
    alarms: DataFrame, keys: Sequence[str], restart_on: Column
) -> DataFrame:
    """Return the alarms reachable by chaining each alarm to the first at or after its ``_due``.

    Chains start at each key's first alarm and wherever ``restart_on`` changes.
    """
    previous = F.lag(restart_on).over(Window.partitionBy(*keys).orderBy("_at"))
    flagged = alarms.withColumns(
        {"_first": previous.isNull(), "_starts": ~previous.eqNullSafe(restart_on)}
    )
    output_cols = alarms.columns

    # Closures are serialized by value, so executors do not need this package installed.
    def filter_reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_expiries = deque()
        for batch in batches:
            step_values = [
                batch[name].to_numpy(False).tolist() for name in _CHAIN_STEP_COLUMNS
            ]
            reachable_mask = []
            for is_first, is_reachable, alarm_time, cooldown_expiry in zip(
                *step_values
            ):
                if is_first:
                    pending_expiries.clear()
                while pending_expiries and pending_expiries[0] <= alarm_time:
                    pending_expiries.popleft()
                    is_reachable = True
                if is_reachable:
                    pending_expiries.append(cooldown_expiry)
                reachable_mask.append(is_reachable)
            yield batch.select(output_cols).filter(reachable_mask)

    return flagged.mapInArrow(filter_reachable, alarms.schema)
