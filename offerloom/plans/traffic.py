"""Jobs that monitor registration traffic: volume, feature drift and offer latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    percentile_approx,
    unix_seconds,
    when,
)

from offerloom.functions.times import SECOND, floor_time, utc_date
from offerloom.models.trees import TreeModel
from offerloom.operators import sketches
from offerloom.operators.encoding import unpivot_categories
from offerloom.operators.keyed import lookup_join
from offerloom.operators.metrics import population_stability
from offerloom.operators.registrations import latest_registrations, valid_registrations
from offerloom.plans.preparation import training_set
from offerloom.schema import ATTRIBUTES, TEXT_ATTRIBUTES
from offerloom.session import materialize
from offerloom.sources.tables import read_log, read_table

_WAIT_PERCENTILES = (50, 95, 99)
# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unseen categories in live traffic, which the deployed model encodes as zeros."""
    model = TreeModel.load(spark, data_dir)
    unseen = _registrations(spark, data_dir).withColumns(
        {name: when(~model.knows(name), col(name)) for name in TEXT_ATTRIBUTES}
    )
    return (
        unpivot_categories(unseen, "user_id", "arrived_at")
        .where(isnotnull("category"))
        .groupBy("attribute_name", "category")
        .agg(
            count("*").alias("messages"),
            count_distinct("user_id").alias("users"),
            F.min("arrived_at").alias("first_seen"),
        )
    )


def training_serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-attribute drift (PSI) between training data and users' latest registrations."""
    registrations = latest_registrations(read_log(spark, data_dir))
    return population_stability(
        training_set(spark, data_dir), registrations, ATTRIBUTES
    )


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid messages per UTC day and estimate daily and trailing 7-day distinct users."""
    arrival_date = utc_date(col("arrived_at"))
    daily_counts = sketches.daily_distinct(
        _registrations(spark, data_dir), arrival_date, "user_id", 7
    )
    return daily_counts.toDF("arrival_date", "messages", "day_users", "week_users")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which user IDs and categories appear in at least 1% of valid messages."""
    fields = ("user_id", *TEXT_ATTRIBUTES)
    frequent = sketches.frequent_values(
        _registrations(spark, data_dir), fields, share=0.01
    )
    return frequent.toDF("field_name", "field_value", "est_messages", "total_messages")


def approx_offer_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served users and estimate offer latency percentiles by first registration date."""
    first_arrival = floor_time(F.min("arrived_at"), SECOND).alias("start")
    start_times = materialize(
        _registrations(spark, data_dir).groupBy("user_id").agg(first_arrival)
    )
    inserts = read_table(spark, data_dir, "stored_offers").select(
        "user_id", "inserted_at"
    )
    inserts_since_start = lookup_join(
        inserts.distinct(), start_times, ["user_id"], "inner", inserts
    ).where(col("inserted_at") >= col("start"))
    # Union the start times back in with a null inserted_at so unserved users are counted too.
    latencies = (
        inserts_since_start.unionByName(start_times, allowMissingColumns=True)
        .groupBy("user_id", "start")
        .agg((unix_seconds(F.min("inserted_at")) - unix_seconds("start")).alias("wait"))
    )
    fractions = [percent / 100 for percent in _WAIT_PERCENTILES]
    percentiles = percentile_approx("wait", fractions, _PERCENTILE_ACCURACY)
    return latencies.groupBy(utc_date(col("start")).alias("arrival_date")).agg(
        count("*").alias("users"),
        count("wait").alias("served_users"),
        *[
            percentiles[i].alias(f"p{percent}_seconds")
            for i, percent in enumerate(_WAIT_PERCENTILES)
        ],
    )


def _registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_registrations(read_log(spark, data_dir))
