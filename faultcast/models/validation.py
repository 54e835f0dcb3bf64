"""Out-of-time validation of failure classifiers."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.models.forests import SEED, fit_failure_model, score_samples
from faultcast.operators.evaluation import ranking_quality
from faultcast.operators.relational import (
    create_literal_df,
    explode_variants,
    spread,
    union_all,
)
from faultcast.operators.samples import (
    NEXT_WEEK_RANGE,
    LabelRange,
    downsample_negatives,
    downsampling_filter,
)
from faultcast.sources.workspace import materialize

_CONCURRENT_FITS = 6
_ROWS_PER_SHUFFLE_GROUP = 1000


def checkpoint_samples(
    samples: DataFrame,
    columns: Sequence[str],
    cutoff: datetime,
    label_range: LabelRange = NEXT_WEEK_RANGE,
    *,
    negative_rate: float,
    scored: Column | None = None,
) -> DataFrame:
    """Checkpoint the training samples for :func:`fit_before_cutoff` and those matching ``scored``.

    By default, ``scored`` selects samples at or after the cutoff. Catalyst pushes the filter below
    the feature joins, so features are never joined to negatives dropped by downsampling. Pass the
    same ``negative_rate`` to both functions.
    """
    in_train = label_range.ends_by(cutoff) & downsampling_filter(negative_rate, SEED)
    scored = F.col("t") >= F.lit(cutoff) if scored is None else scored
    selected = samples.filter(scored | in_train)
    return materialize(selected.select("device_id", "t", "label", *columns))


def fit_before_cutoff(
    samples: DataFrame,
    features: Sequence[str],
    cutoff: datetime,
    label_range: LabelRange = NEXT_WEEK_RANGE,
    *,
    negative_rate: float,
    **forest_params: int,
) -> PipelineModel:
    """Fit a classifier to the labelled samples whose label range ends by the cutoff.

    All positives are kept. Negatives are downsampled and reweighted so scores remain probabilities.
    """
    train = samples.filter(label_range.ends_by(cutoff))
    return fit_failure_model(
        downsample_negatives(train, negative_rate, SEED), features, **forest_params
    )


def _has_both_labels(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("label"))) < F.max(
        F.when(condition, F.col("label"))
    )


def _roc_auc_by_trial(scored: DataFrame, *trial_keys: str) -> dict[tuple, float]:
    """Return the ROC AUC of each trial where it is defined, weighting rows by their ``count``."""
    metrics = ranking_quality(scored, trial_keys, weight="count").dropna(
        subset="roc_auc"
    )
    return {
        tuple(row[name] for name in trial_keys): row.roc_auc
        for row in metrics.collect()
    }


def walk_forward_validate(
    samples: DataFrame,
    features: Sequence[str],
    cutoffs: Sequence[datetime],
    depths: Sequence[int],
    test_span: timedelta,
    label_range: LabelRange = NEXT_WEEK_RANGE,
    *,
    negative_rate: float,
) -> DataFrame:
    """Retrain for each cutoff and tree depth, and compute ROC AUC over the following ``test_span``.

    ``is_best`` marks the depth with the highest mean AUC. Ties go to the smallest depth.
    """

    def in_test(cutoff: datetime) -> Column:
        return (F.col("t") >= F.lit(cutoff)) & (F.col("t") < F.lit(cutoff + test_span))

    def summarise_fold(cutoff: datetime) -> Column:
        return F.struct(
            _has_both_labels(label_range.ends_by(cutoff)).alias("trainable"),
            F.count_if(label_range.ends_by(cutoff)),
            F.count_if(in_test(cutoff)),
            F.count_if(in_test(cutoff) & (F.col("label") == 1)),
        )

    in_any_test = reduce(operator.or_, map(in_test, cutoffs))
    sampling_kwargs = {"label_range": label_range, "negative_rate": negative_rate}
    checkpointed = checkpoint_samples(
        samples, features, max(cutoffs), scored=in_any_test, **sampling_kwargs
    )

    def fit_and_score(trial: tuple[int, int]) -> DataFrame:
        fold, depth = trial
        model = fit_before_cutoff(
            checkpointed, features, cutoffs[fold], max_depth=depth, **sampling_kwargs
        )
        test_counts = (
            checkpointed.filter(in_test(cutoffs[fold]))
            .groupBy("label", *features)
            .count()
        )
        scored = score_samples(model, test_counts)
        return scored.withColumns({"fold": F.lit(fold), "depth": F.lit(depth)})

    fold_stats = samples.agg(*map(summarise_fold, cutoffs)).first()
    trials = list(product(range(len(cutoffs)), depths))
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        thread_target = inheritable_thread_target(samples.sparkSession)(fit_and_score)
        predictions = list(
            pool.map(
                thread_target,
                [trial for trial in trials if fold_stats[trial[0]].trainable],
            )
        )
    aucs = (
        _roc_auc_by_trial(union_all(predictions), "fold", "depth")
        if predictions
        else {}
    )

    def mean_auc(depth: int) -> float:
        return fmean(
            [auc for (_, trial_depth), auc in aucs.items() if trial_depth == depth]
            or [-math.inf]
        )

    best_depth = max(sorted(depths), key=mean_auc)
    return create_literal_df(
        samples.sparkSession,
        [
            (
                cutoffs[fold].date(),
                depth,
                *fold_stats[fold][1:],
                aucs.get((fold, depth)),
                depth == best_depth,
            )
            for fold, depth in trials
        ],
        "cutoff date, max_depth int, n_train bigint, n_test bigint, n_test_positive bigint, "
        "roc_auc double, is_best boolean",
    )


def permutation_importance(
    samples: DataFrame,
    features: Sequence[str],
    cutoff: datetime,
    label_range: LabelRange = NEXT_WEEK_RANGE,
    *,
    negative_rate: float,
) -> DataFrame:
    """Compute the drop in ROC AUC from permuting each feature, on samples at or after the cutoff."""
    in_test = F.col("t") >= F.lit(cutoff)
    trainable, n_test = samples.agg(
        _has_both_labels(label_range.ends_by(cutoff)), F.count_if(in_test)
    ).first()

    aucs = {}
    if trainable:
        checkpointed = checkpoint_samples(
            samples, features, cutoff, label_range, negative_rate=negative_rate
        )
        model = fit_before_cutoff(
            checkpointed, features, cutoff, label_range, negative_rate=negative_rate
        )
        variants = _permute_features(checkpointed.filter(in_test), features, n_test)
        scored = score_samples(model, variants.groupBy(*variants.columns).count())
        aucs = {
            name: auc for (name,), auc in _roc_auc_by_trial(scored, "shuffled").items()
        }
    base_auc = aucs.get(None)
    return create_literal_df(
        samples.sparkSession,
        [
            (
                name,
                n_test,
                base_auc,
                None if base_auc is None else base_auc - aucs[name],
            )
            for name in features
        ],
        "feature string, n_test bigint, base_auc double, importance double",
    )


def _permute_features(
    samples: DataFrame, features: Sequence[str], n_samples: int
) -> DataFrame:
    """Return each sample unchanged, plus one copy per permuted feature, named in ``shuffled``.

    Samples are hashed into random groups and values are cyclically shifted within each group.
    This gives a true permutation without a global sort.
    """
    sample_hash = F.xxhash64(F.lit(SEED), "device_id", "t")
    n_groups = max(1, n_samples // _ROWS_PER_SHUFFLE_GROUP)
    window = Window.partitionBy("group").orderBy(sample_hash)
    feature_values = F.struct(*features)
    shifted = F.coalesce(
        F.lead(feature_values).over(window), F.first(feature_values).over(window)
    )
    variants = [
        {
            "shuffled": permuted_feature,
            **{
                name: F.col("donor")[name] if name == permuted_feature else F.col(name)
                for name in features
            },
        }
        for permuted_feature in (None, *features)
    ]
    partitioned = spread(
        samples.withColumn("group", F.pmod(sample_hash, n_groups)), "group"
    )
    return partitioned.withColumn("donor", shifted).select(
        "label", explode_variants(variants)
    )
