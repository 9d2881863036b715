"""Jobs that evaluate the deployed model and the stored offers against actual user behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnotnull,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from offerloom.functions.numbers import nan_to_null
from offerloom.models.assessment import error_curve, function_margins
from offerloom.models.trees import TreeModel, probability
from offerloom.operators import metrics
from offerloom.operators.encoding import unpivot_categories
from offerloom.operators.keyed import lookup_join
from offerloom.operators.offers import is_selected, latest_offers
from offerloom.operators.preparation import fill_text_nulls
from offerloom.operators.reshaping import aggregate_measures, total, with_placeholders
from offerloom.plans.preparation import training_set
from offerloom.schema import (
    AMOUNT_COLUMNS,
    FUNCTION_COUNTERS,
    FUNCTIONS,
    TEXT_ATTRIBUTES,
    predicted,
)
from offerloom.sources.tables import read_table, repartition_if_small, table_path


def offer_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and bias of the cost and subscription predictions in users' latest offers."""
    history_df = read_table(spark, data_dir, "user_history")
    stats_df = history_df.groupBy("user_id").agg(*map(_moments, AMOUNT_COLUMNS))
    joined_df = stats_df.join(_latest_offers(spark, data_dir), "user_id")
    return aggregate_measures(
        joined_df, "target_name", {name: _errors(name) for name in AMOUNT_COLUMNS}
    )


def offer_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost error of users' latest offers for each category of each text attribute."""
    has_cost = nan_to_null(col(AMOUNT_COLUMNS["cost"])).isNotNull()
    history_df = read_table(spark, data_dir, "user_history").where(
        isnotnull("user_id") & has_cost
    )
    stats_df = (
        fill_text_nulls(history_df)
        .groupBy("user_id", *TEXT_ATTRIBUTES)
        .agg(_moments("cost"))
    )
    joined_df = lookup_join(
        stats_df, _latest_offers(spark, data_dir), ["user_id"], "inner", history_df
    )
    return (
        unpivot_categories(joined_df, "cost", predicted("cost"))
        .groupBy("attribute_name", "category")
        .agg(*[measure.alias(name) for name, measure in _errors("cost").items()])
    )


def offer_auc_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each function's confusion matrix and AUC from the latest offers and actual usage."""
    counters = FUNCTION_COUNTERS.items()
    usage_df = (
        read_table(spark, data_dir, "user_history")
        .groupBy("user_id")
        .agg(
            *[
                count_if(col(counter) > 0).alias(f"{name}_yes")
                for name, counter in counters
            ],
            *[
                count_if(col(counter) <= 0).alias(f"{name}_no")
                for name, counter in counters
            ],
        )
    )

    def build_metrics(function: str) -> dict[str, Column]:
        positives = col(f"{function}_yes")
        negatives = col(f"{function}_no")
        tp, fp = (total(when(is_selected(function), n)) for n in (positives, negatives))
        return {
            "true_pos": tp,
            "false_pos": fp,
            "true_neg": total(negatives) - fp,
            "false_neg": total(positives) - tp,
            "auc": metrics.binary_prediction_auc(
                tp, total(positives), fp, total(negatives)
            ),
        }

    joined_df = usage_df.join(_latest_offers(spark, data_dir), "user_id")
    return aggregate_measures(
        joined_df, "target_name", {name: build_metrics(name) for name in FUNCTIONS}
    )


def model_auc_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed classifier's exact AUC from its margins on the imputed history."""
    margins_df = with_placeholders(_margins(spark, data_dir), "target_name", FUNCTIONS)
    return metrics.exact_auc(margins_df, ["target_name"])


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each deployed classifier's AUC per platform to within 0.01 from score histograms."""
    probabilities_df = _probabilities(spark, data_dir, "platform")
    return metrics.binned_auc(
        probabilities_df, ["target_name", "platform"], tolerance=0.01
    )


def function_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed classifier's precision and recall at thresholds from 5% to 95%."""
    probabilities_df = with_placeholders(
        _probabilities(spark, data_dir), "target_name", FUNCTIONS
    )
    return metrics.threshold_sweep(probabilities_df, ["target_name"], range(5, 100, 5))


def function_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed classifier's calibration curve using 10% probability bins."""
    return metrics.calibration(
        _probabilities(spark, data_dir), ["target_name"], band_percent=10
    )


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's error per boosting round, to choose how many trees to serve."""
    return error_curve(TreeModel.load(spark, data_dir), _rows_to_score(spark, data_dir))


def _latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_offers(read_table(spark, data_dir, "stored_offers"))


def _rows_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        training_set(spark, data_dir), table_path(data_dir, "user_history")
    )


def _margins(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return function_margins(
        TreeModel.load(spark, data_dir), _rows_to_score(spark, data_dir), *extra_cols
    )


def _probabilities(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return _margins(spark, data_dir, *extra_cols).withColumn(
        "score", probability(col("score"))
    )


def _moments(amount: str) -> Column:
    """Aggregate the count, mean and variance of the actual values into a struct named ``amount``.

    These are sufficient statistics for ``_errors``, so a user's rows can be pre-aggregated into
    one before the join with their offer.
    """
    actual = nan_to_null(col(AMOUNT_COLUMNS[amount]))
    stats = {"rows": F.count(actual), "mean": avg(actual), "variance": var_pop(actual)}
    return struct(*[stat.alias(name) for name, stat in stats.items()]).alias(amount)


def _errors(amount: str) -> dict[str, Column]:
    """Return pair count, RMSE and bias aggregates for offers joined to ``_moments``."""
    count, mean, variance = (
        col(f"{amount}.{stat}") for stat in ("rows", "mean", "variance")
    )
    error = col(predicted(amount)).cast("double") - mean
    return {
        "pairs": total(count),
        "rmse": sqrt(
            try_divide(F.sum(count * (error * error + variance)), F.sum(count))
        ),
        "bias": try_divide(F.sum(count * error), F.sum(count)),
    }
