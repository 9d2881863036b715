"""The serving job: parse registrations, score them, and write each offer to table and cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from offerloom.models.registry import OfferModel, load_model
from offerloom.models.trees import ModelChoice
from offerloom.operators import cache_entries, offers
from offerloom.operators.preparation import FillValues
from offerloom.operators.registrations import (
    impute_incomplete_messages,
    classify_messages,
    valid_registrations,
)
from offerloom.plans.preparation import training_means
from offerloom.plans.training import trained_model_path
from offerloom.schema import (
    AMOUNTS,
    LOG_ORDER,
    MESSAGE_ID,
    NUMERIC_ATTRIBUTES,
    PENDING_OFFER_SCHEMA,
    PREDICTIONS,
    predicted,
)
from offerloom.session import job_dir
from offerloom.sources.tables import read_table, stream_parquet, table_path
from offerloom.sources.topics import Topic, open_registration_topic
from offerloom.stores.offers import REJECTED_OFFER_SCHEMA, OfferStores
from offerloom.streaming.backlog import read_rate_limited_stream
from offerloom.streaming.runner import (
    run_to_parquet,
    repartition_for_parallelism,
    start_foreach_batch,
)


def serve(
    spark: SparkSession,
    topic: Topic,
    model_path: str,
    stores: OfferStores,
    state_dir: str,
    batch_limit: int | None = None,
    interval: str | None = None,
    fill_gaps: FillValues | None = None,
) -> StreamingQuery:
    """Score ``topic`` with the saved model, from the start or the checkpoint in ``state_dir``."""
    model = load_model(spark, model_path)
    messages = read_rate_limited_stream(spark, topic, batch_limit, state_dir, interval)
    return start_serving(
        messages, model, stores, f"{state_dir}/checkpoint", interval, fill_gaps
    )


def start_serving(
    messages: DataFrame,
    model: OfferModel,
    stores: OfferStores,
    checkpoint_dir: str,
    interval: str | None = None,
    fill_gaps: FillValues | None = None,
) -> StreamingQuery:
    """Start a query that stores an offer for each message or quarantines it, exactly once."""

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        classified_df = admit_messages(
            repartition_for_parallelism(batch_df, MESSAGE_ID), fill_gaps
        )
        stores.write(score_messages(classified_df, model), write_id)

    return start_foreach_batch(messages, write_batch, checkpoint_dir, interval)


def admit_messages(
    messages: DataFrame, fill_gaps: FillValues | None = None
) -> DataFrame:
    """Parse and validate messages, setting ``reason`` on rejected ones.

    Incomplete registrations are rejected unless ``fill_gaps`` provides imputation values for
    missing numeric attributes.
    """
    parsed_df = classify_messages(messages)
    return (
        parsed_df
        if fill_gaps is None
        else impute_incomplete_messages(parsed_df, fill_gaps)
    )


def score_messages(
    classified_df: DataFrame, model: OfferModel | ModelChoice
) -> DataFrame:
    """Build rows for ``OfferStores.write``: an offer, or the raw message with a ``reason``.

    Rejected messages are also scored, using placeholder values, so that each batch needs only
    one pass over the source. Their predictions are never stored.
    """
    scored_df = model.transform(classified_df.fillna(0, subset=NUMERIC_ATTRIBUTES))
    raw = {
        name: when(isnotnull("reason"), col(name)) for name in ("msg_key", "msg_value")
    }
    return (
        scored_df.withColumn(
            "reason", coalesce("reason", offers.storage_rejection_reason())
        )
        .withColumns(raw | {"version": offers.log_version()})
        .select(
            *LOG_ORDER, *raw, "reason", "field_name", "user_id", *PREDICTIONS, "version"
        )
    )


def stream_score_offers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Score registrations with the trained model into empty stores; return the offer table."""
    run_dir = job_dir(spark, "serving", work_dir)
    stores = OfferStores.in_folder(spark, run_dir)
    model_path = trained_model_path(spark, data_dir)
    serve(
        spark,
        open_registration_topic(data_dir),
        model_path,
        stores,
        run_dir,
        batch_limit,
    ).awaitTermination()
    return stores.table.read().select(
        *MESSAGE_ID, "user_id", *PREDICTIONS, "inserted_at"
    )


def stream_score_to_cache(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Score registrations with the deployed model into the existing stores; return the cache."""
    run_dir = job_dir(spark, "serving", work_dir)
    stores = OfferStores.in_folder(spark, run_dir, starting_from=data_dir)
    serve(
        spark, open_registration_topic(data_dir), data_dir, stores, run_dir, batch_limit
    ).awaitTermination()
    return cache_entries.classify_cache_changes(stores.cache.read()).drop("version")


def stream_score_filling_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score registrations, imputing missing values in incomplete ones; return the offer table.

    Missing strings become ``Unknown``; missing numbers use the mean of the historical training set.
    """
    run_dir = job_dir(spark, "serving", work_dir)
    stores = OfferStores.in_folder(spark, run_dir)
    topic = open_registration_topic(data_dir)
    means = training_means(spark, data_dir)
    serve(spark, topic, data_dir, stores, run_dir, fill_gaps=means).awaitTermination()
    return stores.table.read().select(*MESSAGE_ID, "user_id", *PREDICTIONS)


def stream_describe_offers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score valid messages with the deployed model and write the offers with text descriptions."""
    offer_texts = offers.read_wording(read_table(spark, data_dir, "offer_texts"))
    registrations_df = valid_registrations(
        open_registration_topic(data_dir).stream(spark)
    )
    scored_df = load_model(spark, data_dir).transform(registrations_df)
    described_df = offers.with_description(scored_df, offer_texts).select(
        *MESSAGE_ID,
        "user_id",
        *map(predicted, AMOUNTS),
        "selected_functions",
        "tariff_description",
    )
    return run_to_parquet(described_df, job_dir(spark, "described-offers", work_dir))


def store_offer_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream pending offers into existing stores; return row counts and cached amounts per user."""
    run_dir = job_dir(spark, "storing", work_dir)
    stores = OfferStores.in_folder(
        spark, run_dir, starting_from=data_dir, rejects=REJECTED_OFFER_SCHEMA
    )
    pending_df = stream_parquet(
        spark, table_path(data_dir, "pending_offers"), PENDING_OFFER_SCHEMA
    )
    start_foreach_batch(
        pending_df, stores.write_pending, f"{run_dir}/checkpoint"
    ).awaitTermination()

    counts_df = (
        stores.table.read()
        .groupBy("user_id")
        .agg(count("*").alias("table_rows"), count("offer_seq").alias("new_rows"))
    )
    written_df = cache_entries.classify_cache_changes(stores.cache.read()).where(
        "written"
    )
    cached_amounts_df = written_df.select(
        cache_entries.parse_user_id(col("cache_key")).alias("user_id"),
        *[col(predicted(name)).alias(f"cached_{name}") for name in AMOUNTS],
    )
    return counts_df.join(cached_amounts_df, "user_id", "left")
