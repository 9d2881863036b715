"""Batch scoring jobs for profiles and registrations."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col, explode, lit

from offerloom.models.credits import explain_margins
from offerloom.models.registry import OfferModel, load_model, load_pipeline
from offerloom.models.tracing import trace_stages
from offerloom.models.trees import (
    TreeModel,
    margin_column_name,
    prediction,
    probability,
)
from offerloom.operators import offers, preparation
from offerloom.operators.keyed import collect_ids_by_key
from offerloom.operators.registrations import latest_registrations
from offerloom.operators.reshaping import stack_measures
from offerloom.plans.preparation import training_means
from offerloom.plans.training import trained_model_path
from offerloom.schema import (
    AMOUNTS,
    ATTRIBUTES,
    FUNCTIONS,
    PREDICTIONS,
    TARGETS,
    TEXT_ATTRIBUTES,
    predicted,
)
from offerloom.session import job_dir
from offerloom.sources.tables import read_log, read_repartitioned, read_table
from offerloom.stores.tables import SnapshotTable


def describe_profiles(
    profiles: DataFrame, model: OfferModel, wording: Mapping[str, str]
) -> DataFrame:
    """Score the complete ``profiles`` and render each offer as text."""
    scored = model.transform(preparation.complete_profiles(profiles)).select(
        "id", *PREDICTIONS
    )
    return offers.with_description(scored, wording)


def score_and_describe_profiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Render the trained model's offers as text. Quarantine incomplete profiles in ``work_dir``."""
    model = load_model(spark, trained_model_path(spark, data_dir))
    incomplete = preparation.incomplete_profiles(
        read_table(spark, data_dir, "user_profiles")
    )
    SnapshotTable(spark, job_dir(spark, "incomplete-profiles", work_dir)).replace(
        incomplete
    )
    wording = offers.read_wording(read_table(spark, data_dir, "offer_texts"))
    return describe_profiles(_profiles(spark, data_dir), model, wording)


def score_profiles_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score every complete profile with the deployed model and store the offers."""
    profiles = preparation.complete_profiles(_profiles(spark, data_dir))
    scored = TreeModel.load(spark, data_dir).transform(profiles)
    table = SnapshotTable(spark, job_dir(spark, "profile-offers", work_dir))
    return table.replace(scored.select(col("id").alias("user_id"), *PREDICTIONS))


def score_by_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding, scaling, tree and prediction outputs per complete profile and target."""
    model = TreeModel.load(spark, data_dir)
    known_count = reduce(
        add, [model.knows(name).cast("int") for name in TEXT_ATTRIBUTES]
    )
    encoded = preparation.complete_profiles(_profiles(spark, data_dir)).withColumns(
        {"known_categories": known_count, "scaled_sum": model.scaled_sum()}
    )

    def build_stage_columns(target: str) -> dict[str, Column]:
        margin = col(margin_column_name(target))
        return {
            "known_categories": col("known_categories"),
            "scaled_sum": col("scaled_sum"),
            "margin": margin,
            "probability": probability(margin) if target in FUNCTIONS else lit(None),
            "prediction": prediction(target, margin),
        }

    per_target = stack_measures(
        "target_name", {target: build_stage_columns(target) for target in TARGETS}
    )
    return model.with_margins(encoded).select("id", per_target)


def trace_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each complete profile through the saved pipeline stages to verify the trained model."""
    model = load_pipeline(spark, trained_model_path(spark, data_dir))
    profiles = preparation.complete_profiles(
        read_table(spark, data_dir, "user_profiles")
    )
    traced = trace_stages(collect_ids_by_key(profiles, ATTRIBUTES, "id"), model, "id")
    return traced.withColumn("id", explode("id"))


def explain_profile_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-attribute contributions to the deployed model's margins for complete profiles."""
    profiles = preparation.complete_profiles(_profiles(spark, data_dir))
    return explain_margins(profiles, TreeModel.load(spark, data_dir), "id")


def impute_at_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every profile, imputing nulls with values learned from the training split only."""
    null_count = preparation.null_count(ATTRIBUTES).alias("filled_fields")
    profiles = _profiles(spark, data_dir).select("id", *ATTRIBUTES, null_count)
    imputed = preparation.fill_attributes(profiles, training_means(spark, data_dir))
    return TreeModel.load(spark, data_dir).transform(imputed)


def rescore_offer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each user's latest registration and compare the result with their stored offer."""
    # Encode the selected functions as a bitmask, one bit per function.
    bundle_mask = reduce(
        add,
        [
            offers.is_selected(name).cast("int") * 2**bit
            for bit, name in enumerate(FUNCTIONS)
        ],
    )

    def build_summary_columns(prefix: str) -> list[Column]:
        amounts = [col(predicted(name)).alias(f"{prefix}_{name}") for name in AMOUNTS]
        return [*amounts, bundle_mask.alias(prefix)]

    stored = offers.latest_offers(read_table(spark, data_dir, "stored_offers"))
    registrations = latest_registrations(read_log(spark, data_dir))
    users = registrations.join(
        stored.select("user_id", *build_summary_columns("old")), "user_id"
    )
    scored = (
        TreeModel.load(spark, data_dir)
        .transform(users)
        .select("*", *build_summary_columns("new"))
    )
    retained_count = bit_count(col("old").bitwiseAND(col("new")))
    return scored.select(
        "user_id",
        *[f"{prefix}_{name}" for name in AMOUNTS for prefix in ("old", "new")],
        (bit_count("new") - retained_count).alias("functions_added"),
        (bit_count("old") - retained_count).alias("functions_removed"),
    )


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "user_profiles", ["id"])
