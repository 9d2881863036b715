"""Jobs that render offers as user-facing text and summarize them for product managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count,
    inline,
    struct,
    when,
)

from offerloom.operators import offers
from offerloom.schema import AMOUNTS, FUNCTIONS, PREDICTIONS, predicted
from offerloom.sources.tables import read_table


def render_function_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending offer's six text slots and their concatenation, including empty slots."""
    slots = offers.with_function_slots(
        _pending(spark, data_dir), _wording(spark, data_dir)
    )
    return slots.drop(*PREDICTIONS)


def describe_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending offer with its user-facing description."""
    return offers.with_description(_pending(spark, data_dir), _wording(spark, data_dir))


def offer_bundle_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest offers by function bundle: users, mean cost and subscription length."""
    flags = [when(offers.is_selected(name), "1").otherwise("0") for name in FUNCTIONS]
    means = {f"mean_{name}": avg(predicted(name)) for name in AMOUNTS}
    bundles = (
        offers.latest_offers(read_table(spark, data_dir, "stored_offers"))
        .groupBy(concat(*flags).alias("bundle"))
        .agg(
            count("*").alias("users"),
            *[mean.alias(name) for name, mean in means.items()],
        )
    )
    # Six functions give at most 64 bundles, so it is safe to collect them into one row.
    with_total = bundles.agg(
        collect_list(struct("*")).alias("each"), F.sum("users").alias("all")
    )
    user_share = (col("users") / col("all")).alias("user_share")
    return with_total.select(inline("each"), "all").select(
        "bundle", "users", user_share, *means
    )


def _pending(spark: SparkSession, data_dir: str) -> DataFrame:
    pending = offers.deduplicate_pending_offers(
        read_table(spark, data_dir, "pending_offers")
    )
    return pending.select("offer_seq", "user_id", *PREDICTIONS)


def _wording(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return offers.read_wording(read_table(spark, data_dir, "offer_texts"))
