"""Model evaluation metrics. Input samples must have a finite ``score`` and a ``label``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import ceil_div, signed_log, zero_if_null
from faultcast.operators.ordered import MergeableAggregate, add_running_aggregates
from faultcast.operators.relational import (
    create_literal_df,
    prepare_lookup_table,
    explode_variants,
    union_all,
)
from faultcast.sources.workspace import materialize

# Minimum number of log-scale buckets per factor of e when ranking scores.
_SCORE_BANDS = 64


def _precision_recall_f1() -> dict[str, Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision": F.try_divide(tp, tp + fp),
        "recall": F.try_divide(tp, tp + fn),
        "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
    }


def classification_metrics(
    samples: DataFrame, thresholds: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per group and threshold.

    A sample is predicted positive if ``score >= threshold``. Unlabelled samples are skipped, and
    metrics with a zero denominator are null.
    """
    positive = F.col("label") == 1

    def confusion_matrix(threshold: float) -> dict[str, object]:
        flagged = F.col("score") >= threshold
        return {
            "threshold": float(threshold),
            "tp": F.count_if(flagged & positive),
            "fp": F.count_if(flagged & ~positive),
            "fn": F.count_if(~flagged & positive),
            "tn": F.count_if(~flagged & ~positive),
        }

    labelled = samples.where(F.col("label").isNotNull())
    return (
        labelled.groupBy(*by)
        .agg(explode_variants(map(confusion_matrix, thresholds)))
        .withColumns(_precision_recall_f1())
    )


def flag_agreement(samples: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Compute sample counts and the failure rate for each combination of predictor flags."""
    return samples.groupBy(*(flag.alias(name) for name, flag in flags.items())).agg(
        F.count("*").alias("n_samples"),
        F.sum("label").alias("n_positive"),
        F.avg("label").alias("failure_rate"),
    )


def count_by_score(
    samples: DataFrame,
    by: Sequence[str] = (),
    *extra_aggs: Column,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_samples``, ``n_positive`` and any extra aggregates per group and score."""
    n = F.col(weight) if weight else F.lit(1)
    labelled = samples.where(F.col("label").isNotNull())
    return labelled.groupBy(*by, "score").agg(
        F.sum(n).alias("n_samples"),
        F.sum(n * F.col("label")).alias("n_positive"),
        *extra_aggs,
    )


def _add_cumulative_counts(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add sample and positive counts for higher scores (``_above``) and the group (``_total``)."""
    counts = {
        "samples": MergeableAggregate(F.sum, "n_samples"),
        "positive": MergeableAggregate(F.sum, "n_positive"),
    }
    counts_above = {f"{name}_above": agg for name, agg in counts.items()}
    ranked = add_running_aggregates(
        materialize(score_counts).withColumn("descending", -F.col("score")),
        by,
        ["descending"],
        signed_log("descending") * _SCORE_BANDS,
        before=counts_above,
        overall={f"{name}_total": agg for name, agg in counts.items()},
    )
    return ranked.fillna(0, list(counts_above)).drop("descending")


def precision_recall_curve(samples: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 at each distinct score. ``is_best`` marks the highest F1."""
    tp = F.col("positive_above") + F.col("n_positive")
    curve = materialize(
        _add_cumulative_counts(count_by_score(samples), [])
        .select(
            F.col("score").alias("threshold"),
            tp.alias("tp"),
            (F.col("samples_above") + F.col("n_samples") - tp).alias("fp"),
            (F.col("positive_total") - tp).alias("fn"),
        )
        .withColumns(_precision_recall_f1())
    )
    best_threshold = curve.select(
        F.max_by("threshold", F.struct("f1", "threshold"))
    ).scalar()
    return curve.withColumn("is_best", F.col("threshold") == best_threshold)


def ranking_quality(
    samples: DataFrame, by: Sequence[str] = (), *, weight: str | None = None
) -> DataFrame:
    """Compute exact ROC AUC (ties count as half) and average precision per group.

    ``weight`` optionally names a column holding the number of samples each row represents.
    """
    positives = F.col("n_positive")
    negatives = F.col("n_samples") - positives
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    concordant_pairs = F.sum(negatives * (F.col("positive_above") + positives / 2))
    precision = F.try_divide(
        F.col("positive_above") + positives, F.col("samples_above") + F.col("n_samples")
    )
    return (
        _add_cumulative_counts(count_by_score(samples, by, weight=weight), by)
        .groupBy(*by)
        .agg(
            zero_if_null(F.sum(positives)).alias("n_positive"),
            zero_if_null(F.sum(negatives)).alias("n_negative"),
            F.try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
            F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )


def score_calibration(samples: DataFrame, n_bins: int) -> DataFrame:
    """Compute the mean score, failure rate and Brier score in equal-width bins over ``[0, 1]``."""
    score, label = F.col("score"), F.col("label")
    bin_index = F.floor(
        F.greatest(F.lit(0.0), F.least(score * n_bins, F.lit(n_bins - 1.0)))
    )
    return samples.groupBy(bin_index.cast("int").alias("band")).agg(
        F.count("*").alias("n_samples"),
        F.sum(label).alias("n_positive"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("failure_rate"),
        F.avg((score - label) * (score - label)).alias("brier"),
    )


def inspection_yield(samples: DataFrame, budget_pcts: Sequence[int]) -> DataFrame:
    """Compute hits, precision and recall at each ``t`` for the top k percent of devices by score.

    To avoid ranking every sample, each budget's cutoff is derived from the counts per score.
    Only devices tied at the cutoff are sorted, by ascending ``device_id``.
    """
    samples = materialize(samples.select("t", "score", "device_id", "label"))
    score_counts = count_by_score(
        samples,
        ["t"],
        F.min("device_id").alias("lowest"),
        F.max("device_id").alias("highest"),
    )
    cutoffs = (
        _add_cumulative_counts(score_counts, ["t"])
        .withColumn("budget_pct", F.explode(F.lit(list(budget_pcts))))
        .withColumn(
            "n_picked", ceil_div(F.col("samples_total") * F.col("budget_pct"), 100)
        )
        .withColumn("places", F.col("n_picked") - F.col("samples_above"))
        .where(F.col("places").between(1, F.col("n_samples")))
    )

    device_id, min_id, max_id = (
        F.col(c).cast("double") for c in ("device_id", "lowest", "highest")
    )
    tied_samples = add_running_aggregates(
        materialize(samples.join(prepare_lookup_table(cutoffs), ["t", "score"])),
        ["t", "budget_pct"],
        ["device_id"],
        (device_id - min_id) / (max_id - min_id + 1),
        before={"ahead": MergeableAggregate(F.sum, F.lit(1))},
    )
    is_selected = zero_if_null("ahead") < F.col("places")
    n_hits = F.max("positive_above") + F.count_if(is_selected & (F.col("label") == 1))
    return (
        tied_samples.groupBy("t", "budget_pct", "n_picked")
        .agg(n_hits.alias("n_hits"), F.max("positive_total").alias("n_positive"))
        .withColumn("precision", F.col("n_hits") / F.col("n_picked"))
        .withColumn("recall", F.try_divide("n_hits", "n_positive"))
    )


def f1_confidence_interval(
    samples: DataFrame,
    thresholds: Sequence[float],
    *,
    confidence: float = 0.95,
    resamples: int = 2000,
    seed: int = 42,
    key: str = "device_id",
) -> DataFrame:
    """Compute F1 per threshold with a device-level bootstrap confidence interval.

    Uses a Poisson bootstrap: each device gets an independent Poisson(1) weight in each resample,
    so tasks need no coordination. Devices with identical counts share a single draw.
    """
    positive = F.col("label") == 1

    def f1_terms(threshold: float) -> dict[str, object]:
        flagged = F.col("score") >= threshold
        return {
            "threshold": float(threshold),
            "numerator": 2 * F.count_if(flagged & positive),
            "denominator": F.count_if(flagged) + F.count_if(positive),
        }

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for threshold, group in batch.groupby("threshold"):
                sums = np.zeros((resamples, 2), dtype=np.int64)
                counts = group[["numerator", "denominator", "n_devices"]].to_numpy()
                for *terms, n_devices in counts:
                    draws = np.random.default_rng([seed, *terms]).poisson(
                        n_devices, resamples
                    )
                    sums += np.outer(draws, terms)
                pdf = pd.DataFrame(sums, columns=["numerator", "denominator"])
                yield pdf.assign(threshold=threshold, resample=pdf.index)

    device_counts = (
        samples.groupBy(key)
        .agg(explode_variants(map(f1_terms, thresholds)))
        .groupBy("threshold", "numerator", "denominator")
        .agg(F.count("*").alias("n_devices"))
    )
    resampled = (
        device_counts.mapInPandas(
            resample,
            "numerator bigint, denominator bigint, threshold double, resample bigint",
        )
        .groupBy("threshold", "resample")
        .agg(
            F.try_divide(F.sum("numerator"), F.sum("denominator")).alias("resampled_f1")
        )
    )
    thresholds_df = create_literal_df(
        samples.sparkSession, zip(thresholds), "threshold double"
    )
    tail_prob = (1 - confidence) / 2
    totals = [
        F.sum(F.col(term) * F.col("n_devices")) for term in ("numerator", "denominator")
    ]
    return (
        union_all([thresholds_df, device_counts, resampled])
        .groupBy("threshold")
        .agg(
            zero_if_null(F.sum("n_devices")).alias("n_devices"),
            F.try_divide(*totals).alias("f1"),
            F.percentile("resampled_f1", tail_prob).alias("f1_low"),
            F.percentile("resampled_f1", 1 - tail_prob).alias("f1_high"),
        )
    )
