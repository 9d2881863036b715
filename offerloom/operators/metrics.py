"""Model evaluation and population drift metrics.

The ranking metrics expect a ``score`` column and a 0/1 ``label`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from offerloom.functions.numbers import exceeds
from offerloom.operators.keyed import lookup_join, running_sum
from offerloom.operators.reshaping import total, with_placeholders
from offerloom.session import materialize


def rmse(prediction: Column, actual: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = prediction - actual
    return sqrt(avg(error * error))


def binary_prediction_auc(
    true_positives: Column,
    positives: Column,
    false_positives: Column,
    negatives: Column,
) -> Column:
    """Compute the ROC AUC of binary predictions; null if either class is empty."""
    return (
        try_divide(true_positives, positives)
        + try_divide(negatives - false_positives, negatives)
    ) / 2


def exact_auc(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per key, counting tied positive-negative pairs as half.

    Rows are first aggregated by score. A cumulative count of the negatives below each score
    then avoids enumerating the pairs.
    """
    return _auc_from_counts(materialize(_count_classes_by_score(scores_df, keys)), keys)


def binned_auc(
    scores_df: DataFrame, keys: Sequence[str], tolerance: float, num_bins: int = 2**14
) -> DataFrame:
    """Approximate ``exact_auc`` within ``tolerance`` using a histogram of scores between 0 and 1.

    Only pairs that share a bin but not a score can be misranked, which bounds the error per key.
    The rare keys whose error bound exceeds the tolerance are computed exactly in a second pass.
    """
    histogram_df = scores_df.groupBy(
        *keys, floor(col("score") * num_bins).alias("bin")
    ).agg(*_class_counts(), (F.min("score") < F.max("score")).alias("mixed"))
    window = Window.partitionBy(*keys).orderBy("bin")
    max_bin_error = when(col("mixed"), col("positives") * (col("negatives") / 2))
    estimates_df = materialize(
        histogram_df.withColumn("negatives_so_far", F.sum("negatives").over(window))
        .groupBy(*keys)
        .agg(
            *_auc_aggregates(),
            exceeds(_pair_fraction(max_bin_error), tolerance).alias("too_coarse"),
        )
    )
    within_tolerance_df = estimates_df.where(~col("too_coarse")).drop("too_coarse")
    fallback_keys_df = estimates_df.where("too_coarse").select(*keys)
    if fallback_keys_df.isEmpty():
        return within_tolerance_df
    counts_df = lookup_join(
        materialize(_count_classes_by_score(scores_df, keys)),
        fallback_keys_df,
        keys,
        "inner",
    )
    return within_tolerance_df.unionByName(_auc_from_counts(counts_df, keys))


def threshold_sweep(
    scores_df: DataFrame, keys: Sequence[str], cutoff_percents: Sequence[int]
) -> DataFrame:
    """Compute precision and recall per key and cutoff, predicting positive above the cutoff."""
    # Aggregate by the highest cutoff exceeded first, so that only the counts are exploded.
    exceeded = [
        when(col("score") > p / 100, p) for p in sorted(cutoff_percents, reverse=True)
    ]
    highest_cutoff = when(~isnan("score"), coalesce(*exceeded)).alias("passed")
    counts_df = scores_df.groupBy(*keys, highest_cutoff).agg(*_class_counts())
    above_cutoff = col("passed") >= col("cutoff_percent")
    predicted_positives = total(when(above_cutoff, col("positives") + col("negatives")))
    true_positives = total(when(above_cutoff, col("positives")))
    return (
        counts_df.withColumn("cutoff_percent", explode(lit(list(cutoff_percents))))
        .groupBy(*keys, "cutoff_percent")
        .agg(
            predicted_positives.alias("offered"),
            true_positives.alias("hits"),
            try_divide(true_positives, predicted_positives).alias("precision_value"),
            try_divide(true_positives, F.sum("positives")).alias("recall_value"),
        )
    )


def calibration(
    scores_df: DataFrame, keys: Sequence[str], band_percent: int
) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate per key and score band."""
    last_band = 99 // band_percent
    band = least(floor(col("score") * 100 / band_percent), lit(last_band))
    return scores_df.groupBy(
        *keys, (band * band_percent).cast("int").alias("from_percent")
    ).agg(
        count("*").alias("scored_rows"),
        avg("score").alias("mean_probability"),
        avg("label").alias("positive_share"),
    )


def population_stability(
    training_df: DataFrame, live_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's population stability index (PSI), with additive smoothing of 0.5."""

    def unpivot_values(df: DataFrame, is_live: bool) -> DataFrame:
        strings_df = df.select(*[col(name).cast("string") for name in columns])
        values_df = strings_df.unpivot([], list(columns), "attribute_name", "value")
        return values_df.withColumn("is_live", lit(is_live))

    counts_df = (
        unpivot_values(training_df, False)
        .unionByName(unpivot_values(live_df, True))
        .groupBy("attribute_name", "value")
        .agg(
            count_if("is_live").alias("live"),
            count_if(~col("is_live")).alias("training"),
        )
    )
    actual = col("live") + 0.5
    expected = col("training") + 0.5
    # The population totals cancel out of the log term, so no extra pass is needed to compute them.
    log_ratio = log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    return (
        with_placeholders(counts_df, "attribute_name", columns)
        .groupBy("attribute_name")
        .agg(
            count("live").alias("class_count"),
            greatest(psi, lit(0.0)).alias("stability_index"),
            total(when(col("training") == 0, col("live"))).alias("new_users"),
        )
    )


def _class_counts() -> list[Column]:
    label = col("label")
    return [
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
    ]


def _count_classes_by_score(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scores_df.groupBy(*keys, "score").agg(*_class_counts())


def _auc_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cumulative_df = running_sum(
        counts_df, keys, ["score"], col("negatives"), "negatives_so_far"
    )
    return cumulative_df.groupBy(*keys).agg(*_auc_aggregates())


def _auc_aggregates() -> list[Column]:
    concordant_pairs = col("positives") * (
        col("negatives_so_far") - col("negatives") / 2
    )
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        _pair_fraction(concordant_pairs).alias("auc"),
    ]


def _pair_fraction(pairs: Column) -> Column:
    return try_divide(
        F.sum(pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )
