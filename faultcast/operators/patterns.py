"""Telemetry pattern mining: site-wide incidents, event sequences and frequent code itemsets."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, bucket_index, bucket_start
from faultcast.operators.relational import prepare_lookup_table, spread, union_all
from faultcast.operators.samples import NEXT_WEEK_RANGE, LabelRange, label_scores
from faultcast.operators.timing import sessionize_spans
from faultcast.sources.workspace import materialize


def _meets_min_share(count: Column, total: Column | int, min_share: Fraction) -> Column:
    return count * min_share.denominator >= F.lit(total) * min_share.numerator


def site_incidents(
    events: DataFrame,
    devices: DataFrame,
    failures: DataFrame,
    bucket_width: timedelta,
    min_devices: int,
    min_share: Fraction,
) -> DataFrame:
    """Detect intervals in which many devices at a site report the same event kind.

    A time bucket qualifies if at least ``min_devices`` and ``min_share`` of the site's devices
    report that kind within it. Consecutive qualifying buckets are merged into one incident.
    """
    device_sites = devices.filter(F.col("site").isNotNull()).select("device_id", "site")
    bucket = bucket_index("ts", bucket_width).alias("bucket")
    reports = (
        events.filter(F.col("kind").isNotNull())
        .select("device_id", "kind", bucket)
        .distinct()
        .join(device_sites, "device_id")
    )
    failed_devices = (
        failures.select("device_id", bucket).distinct().join(device_sites, "device_id")
    )

    n_reporting = F.col("reporting")
    is_incident = (n_reporting >= min_devices) & _meets_min_share(
        n_reporting, F.col("installed"), min_share
    )
    # Gaps and islands: the bucket index minus its row number is constant for consecutive buckets.
    island_id = F.col("bucket") - F.row_number().over(
        Window.partitionBy("site", "kind").orderBy("bucket")
    )
    incident_buckets = prepare_lookup_table(
        reports.groupBy("site", "kind", "bucket")
        .agg(F.count("*").alias("reporting"))
        .join(device_sites.groupBy("site").agg(F.count("*").alias("installed")), "site")
        .filter(is_incident)
        .select("site", "kind", "bucket", island_id.alias("run"))
    )
    affected_devices = union_all(
        [
            reports.join(incident_buckets, ["site", "kind", "bucket"]),
            failed_devices.withColumnRenamed("device_id", "failed_id").join(
                incident_buckets, ["site", "bucket"]
            ),
        ]
    )
    return (
        affected_devices.groupBy("site", "kind", "run")
        .agg(
            bucket_start(F.min("bucket"), bucket_width).alias("start_ts"),
            bucket_start(F.max("bucket") + 1, bucket_width).alias("end_ts"),
            F.count_distinct("device_id").alias("n_devices"),
            F.count_distinct("failed_id").alias("n_failed_devices"),
        )
        .drop("run")
    )


def mine_frequent_sequences(
    events: DataFrame, max_gap: timedelta, min_support: Fraction
) -> DataFrame:
    """Find ordered pairs and triples of event kinds in at least ``min_support`` of episodes.

    An episode is a session of a device's events with no gap longer than ``max_gap``. It contains
    (a, b, c) if some b occurs after its first a and before its last c. Each episode therefore
    reduces to the first and last position of each kind, avoiding an event self-join. Infrequent
    kinds are pruned early, since no frequent pattern can contain one. Duplicates have no effect.
    """
    bucketed_events = events.filter(F.col("kind").isNotNull()).select(
        "device_id",
        "kind",
        bucket_index("ts", max_gap).alias("bucket"),
        F.struct("ts", "event_id").alias("position"),
    )
    episode_keys = ["device_id", "episode"]
    spans = materialize(_build_episode_spans(bucketed_events, max_gap))
    n_episodes = spans.filter("opens").count()
    is_frequent = _meets_min_share(F.col("n_episodes"), n_episodes, min_support)

    kind_spans = (
        spans.filter(~F.col("alone"))
        .groupBy(*episode_keys, "kind")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    frequent_kinds = (
        kind_spans.groupBy("kind")
        .agg(F.count("*").alias("n_episodes"))
        .filter(is_frequent)
    )
    buckets = F.sequence(
        bucket_index(F.min("first.ts"), max_gap),
        bucket_index(F.max("last.ts"), max_gap),
    )
    episode_summaries = (
        kind_spans.join(prepare_lookup_table(frequent_kinds), "kind", "left_semi")
        .groupBy(*episode_keys)
        .agg(
            F.collect_list(F.struct("kind", "first", "last")).alias("kinds"),
            buckets.alias("bucket"),
        )
        .withColumn("bucket", F.explode("bucket"))
    )

    # The set of following kinds only shrinks over an episode, so the longest list covers them all.
    kinds_before = F.filter("kinds", lambda span: span["first"] < F.col("position"))[
        "kind"
    ]
    kinds_after = F.filter("kinds", lambda span: span["last"] > F.col("position"))[
        "kind"
    ]
    pairs = (
        bucketed_events.join(episode_summaries, ["device_id", "bucket"])
        .select(
            *episode_keys,
            "kind",
            kinds_before.alias("before"),
            kinds_after.alias("after"),
        )
        .distinct()
        .withColumn("first_kind", F.explode("before"))
        .groupBy(*episode_keys, "first_kind", F.col("kind").alias("second_kind"))
        .agg(F.max_by("after", F.size("after")).alias("after"))
    )
    third_kind_or_null = F.explode(F.array_append("after", F.lit(None).cast("string")))
    return (
        pairs.withColumn("third_kind", third_kind_or_null)
        .groupBy("first_kind", "second_kind", "third_kind")
        .agg(F.count("*").alias("n_episodes"))
        .filter(is_frequent)
        .withColumn("support", F.try_divide("n_episodes", F.lit(n_episodes)))
    )


def _build_episode_spans(bucketed_events: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the ``first`` and ``last`` position and the ``episode`` per device, bucket and kind.

    ``opens`` flags the first span of each episode, and ``alone`` flags single-event episodes.
    """
    spans = (
        bucketed_events.groupBy("device_id", "bucket", "kind")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .withColumns({"first_ts": F.col("first.ts"), "last_ts": F.col("last.ts")})
    )
    device_window = Window.partitionBy("device_id").orderBy("first_ts", "last_ts")
    is_start = F.lag("episode", 1, -1).over(device_window) != F.col("episode")
    is_end = F.lead("episode", 1, -1).over(device_window) != F.col("episode")
    is_singleton = is_start & is_end & (F.col("first") == F.col("last"))
    return sessionize_spans(spans, ["device_id"], max_gap, "episode").select(
        "device_id",
        "episode",
        "kind",
        "first",
        "last",
        is_start.alias("opens"),
        is_singleton.alias("alone"),
    )


def failure_code_rules(
    events: DataFrame,
    devices: DataFrame,
    failures: DataFrame,
    min_baskets: int,
    min_support: Fraction,
    max_size: int,
    label_range: LabelRange = NEXT_WEEK_RANGE,
) -> DataFrame:
    """Find frequent itemsets of event codes, with their confidence and lift for a later failure.

    A basket contains the distinct codes for one device and day. Itemsets grow one code at a time
    (Apriori): only frequent itemsets are extended, and only with frequent codes.
    """
    day_end = bucket_start(bucket_index("ts", DAY) + 1, DAY).alias("t")
    codes = (
        events.filter(F.col("code").isNotNull())
        .select("device_id", day_end, "code")
        .distinct()
    )
    basket_keys = ["device_id", "t", "label"]
    items = materialize(
        label_scores(codes, devices, failures, label_range).select(*basket_keys, "code")
    )
    baskets = items.select(*basket_keys).distinct()
    n_baskets, base_rate = baskets.agg(F.count("*"), F.avg("label")).first()

    def find_frequent_itemsets(
        candidates: DataFrame, itemset_col: str, weight: Column
    ) -> DataFrame:
        counts = candidates.groupBy(itemset_col).agg(
            F.sum(weight).alias("n_baskets"),
            F.sum(weight * F.col("label")).alias("n_positive"),
        )
        support_count = F.col("n_baskets")
        is_frequent = (support_count >= min_baskets) & _meets_min_share(
            support_count, n_baskets, min_support
        )
        return prepare_lookup_table(counts.filter(is_frequent))

    # Each row holds an itemset prefix (`codes`) and the basket codes that could extend it (`rest`).
    prefixes = materialize(
        items.join(find_frequent_itemsets(items, "code", F.lit(1)), "code", "left_semi")
        .groupBy(*basket_keys)
        .agg(F.sort_array(F.collect_list("code")).alias("rest"))
        .groupBy("label", "rest")
        .agg(F.count("*").alias("copies"), F.lit(None).cast("string").alias("codes"))
        .transform(spread, "rest")
    )
    itemsets_by_level = []
    for _ in range(max_size):
        extended = prefixes.select(
            "*", F.posexplode("rest").alias("index", "code")
        ).select(
            "label",
            "copies",
            F.concat_ws(",", "codes", "code").alias("codes"),
            F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        )
        itemsets_by_level.append(
            find_frequent_itemsets(extended, "codes", F.col("copies"))
        )
        prefixes = extended.join(itemsets_by_level[-1], "codes", "left_semi")

    confidence = F.col("n_positive") / F.col("n_baskets")
    lift = F.try_divide(confidence, F.lit(base_rate).cast("double"))
    return union_all(itemsets_by_level).withColumns(
        {"confidence": confidence, "lift": lift}
    )
