"""Operating the serving job: recovery drills, model rollouts, progress and live endpoints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import cache, partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    lit,
    substring_index,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from offerloom.models.registry import OfferModel, load_model
from offerloom.models.trees import ModelChoice, TreeModel
from offerloom.operators import cache_entries
from offerloom.operators.keyed import latest_per_key, lookup_join, running_sum
from offerloom.operators.preparation import FillValues
from offerloom.operators.reshaping import aggregate_measures, total
from offerloom.plans.training import trained_model_path
from offerloom.schema import MESSAGE_ID, PREDICTIONS, uniform_schema
from offerloom.session import job_dir
from offerloom.sources.tables import read_table
from offerloom.sources.topics import open_registration_topic, open_topic
from offerloom.stores.external import open_external_stores
from offerloom.stores.folder import Folder
from offerloom.stores.offers import (
    OFFER_ROW_SCHEMA,
    WRITE_ORDER,
    BatchJournal,
    OfferStores,
)
from offerloom.streaming.backlog import stream_log_in_batches
from offerloom.streaming.runner import (
    parse_batch_id,
    run_one_batch,
    repartition_for_parallelism,
    start_foreach_batch,
)
from offerloom.streaming.serving import (
    admit_messages,
    score_messages,
    serve,
    start_serving,
)

ROLLOUT_DELAY = timedelta(days=14)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SWITCH_TIME_FILE = "switch_at"


class DrillOutage(ConnectionError):
    """The failure that a recovery drill causes on purpose."""


class _UnreachableStore:
    def write(self, rows: DataFrame, write_id: str) -> bool:
        raise DrillOutage(f"recovery drill: write {write_id} is refused on purpose")


@dataclass(frozen=True)
class Release:
    """A saved model and the arrival time from which on it serves; None means from the start."""

    name: str
    model_path: str
    starts_at: datetime | None = None


def start_rollout(
    messages: DataFrame,
    releases: Sequence[Release],
    stores: OfferStores,
    checkpoint: str,
    interval: str | None = None,
    fill_gaps: FillValues | None = None,
) -> StreamingQuery:
    """Serve each message with the last of ``releases`` that had started when it arrived.

    The choice depends on the message alone, so replays, stragglers and batches that straddle a
    switch all get it right. A model is loaded when the first message for it comes.
    """
    load = cache(partial(load_model, messages.sparkSession))
    started = [
        when(col("arrived_at") >= lit(release.starts_at), number)
        for number, release in enumerate(releases[1:], start=1)
    ]
    release_no = coalesce(*reversed(started), lit(0))
    model_name = get(lit([release.name for release in releases]), release_no)

    def offers_of(
        rows: DataFrame, served: list[int], model: OfferModel | ModelChoice
    ) -> DataFrame:
        admitted = admit_messages(rows.where(release_no.isin(served)), fill_gaps)
        return score_messages(admitted, model).withColumn("model_name", model_name)

    def write(raw: DataFrame, write_id: str) -> None:
        # Messages are routed before they are parsed, so each is parsed once without being cached.
        needed = raw.agg(collect_set(release_no)).first()[0]
        batch = repartition_for_parallelism(raw, MESSAGE_ID)
        models = {
            number: load(releases[number].model_path) for number in sorted(needed)
        }
        # Models in the serving form share one pass over the batch; any other needs its own.
        sharing = [
            number for number, model in models.items() if isinstance(model, TreeModel)
        ]
        parts = [
            offers_of(batch, [it], model)
            for it, model in models.items()
            if it not in sharing
        ]
        if sharing:
            choice = array_position(lit(sharing), release_no) - 1
            together = ModelChoice([models[number] for number in sharing], choice)
            parts.append(offers_of(batch, sharing, together))
        if parts:
            stores.write(reduce(DataFrame.unionByName, parts), write_id)

    return start_foreach_batch(messages, write, checkpoint, interval)


def batch_reports(journal: BatchJournal) -> DataFrame:
    """Each serving batch's last attempt, with its ``stream``, ``batch_no`` and ``messages``."""
    return latest_per_key(journal.read(), ["write_id"], ["started_ms"]).withColumns(
        {
            "stream": substring_index("write_id", "-", 1),
            "batch_no": parse_batch_id(col("write_id")),
            "messages": coalesce(col("offers") + col("rejected"), lit(0)),
        }
    )


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """A recovery drill: stop the job, fail it between its two stores, and let it finish.

    The first run is stopped after one batch. The second cannot reach the offer table, so it fails
    with a batch that only the cache has. The third replays that batch and does the rest. Returns
    the offer table, with each user's cached cost beside it.
    """
    folder = job_dir(spark, "recovery-drill", work_dir)
    stores = OfferStores.in_folder(spark, folder)
    messages = stream_log_in_batches(spark, data_dir, folder)
    model = load_model(spark, data_dir)

    def start(destinations: OfferStores, interval: str | None = None) -> StreamingQuery:
        return start_serving(
            messages, model, destinations, f"{folder}/checkpoint", interval
        )

    run_one_batch(partial(start, stores))
    try:
        start(replace(stores, table=_UnreachableStore())).awaitTermination()
    except StreamingQueryException as failure:
        if DrillOutage.__name__ not in str(failure):
            raise
    start(stores).awaitTermination()

    cached = cache_entries.classify_cache_changes(stores.cache.read()).select(
        cache_entries.parse_user_id(col("cache_key")).alias("user_id"),
        col("predicted_cost").alias("cached_cost"),
    )
    table = stores.table.read().select(*MESSAGE_ID, "user_id", *PREDICTIONS)
    return lookup_join(table, cached, ["user_id"]).select(*table.columns, "cached_cost")


def stream_model_rollout(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    switch_at: datetime | None = None,
) -> DataFrame:
    """Serve the log across a switch from the deployed to the trained model; return the offers.

    ``switch_at`` is by default ``ROLLOUT_DELAY`` into the log. It is recorded in the work folder,
    so a resumed run serves the messages that have come since, under the same switch.
    """
    folder = job_dir(spark, "rollout", work_dir)
    releases = [Release("deployed", data_dir)]
    if switch_at := _resolve_switch_time(Folder(spark, folder), data_dir, switch_at):
        releases.append(
            Release("retrained", trained_model_path(spark, data_dir), switch_at)
        )
    # Full precision, so that the two models' offers can be compared with their batch scores.
    stores = OfferStores.in_folder(
        spark, folder, offers=OFFER_ROW_SCHEMA | uniform_schema(PREDICTIONS, "double")
    )
    messages = open_registration_topic(data_dir).stream(spark)
    start_rollout(messages, releases, stores, f"{folder}/checkpoint").awaitTermination()
    return stores.table.read().select(
        *MESSAGE_ID, "user_id", "model_name", *PREDICTIONS
    )


def _resolve_switch_time(
    folder: Folder, data_dir: str, wanted: datetime | None
) -> datetime | None:
    """The rollout's switch time. It stays open while there is neither a wish nor a message."""
    if note := folder.read_note(_SWITCH_TIME_FILE):
        if wanted is not None and wanted.astimezone(UTC).isoformat() != note:
            raise ValueError(f"this rollout already switches at {note}")
        return datetime.fromisoformat(note)
    if wanted is None:
        log = read_table(folder.spark, data_dir, "registration_log")
        first_arrival = log.agg(unix_micros(F.min("arrived_at"))).first()[0]
        if first_arrival is None:
            return None
        wanted = _EPOCH + timedelta(microseconds=first_arrival) + ROLLOUT_DELAY
    folder.write_note(_SWITCH_TIME_FILE, wanted.astimezone(UTC).isoformat())
    return wanted


def stream_progress_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Serve the log in bounded batches; report each one's rows, time, backlog and writes.

    A batch's backlog is what was left, after it, of the messages that its run had to serve.
    """
    folder = job_dir(spark, "serving", work_dir)
    stores = OfferStores.in_folder(spark, folder)
    messages = stream_log_in_batches(spark, data_dir, folder, batch_limit)
    model = load_model(spark, data_dir)
    stores.journal.arrived = read_table(spark, data_dir, "registration_log").count()
    start_serving(messages, model, stores, f"{folder}/checkpoint").awaitTermination()

    reports = batch_reports(stores.journal)
    return running_sum(
        reports, ["stream"], ["batch_no"], col("messages"), "served"
    ).select(
        "batch_no",
        timestamp_millis("started_ms").alias("started_at"),
        "messages",
        "offers",
        "rejected",
        (col("arrived") - col("served")).alias("backlog"),
        "duration_ms",
        *[
            f"{store}_{measure}"
            for store in WRITE_ORDER
            for measure in ("outcome", "ms")
        ],
    )


def stream_broker_to_live_stores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Serve with the deployed model between the endpoints that the session names.

    The settings are ``spark.offerloom.topic`` (``kafka://servers/name``), ``.cacheUrl``
    (``redis://...``), ``.tableUrl`` (``jdbc:...``) and ``.tableName``. An endpoint that is not
    named stays on the file system. Returns, per store, what served as it and what it was sent.
    """
    address, *endpoints = (
        spark.conf.get(f"spark.offerloom.{name}", None)
        for name in ("topic", "cacheUrl", "tableUrl", "tableName")
    )
    folder = job_dir(spark, "live-serving", work_dir)
    topic = open_topic(address) if address else open_registration_topic(data_dir)
    stores = open_external_stores(OfferStores.in_folder(spark, folder), *endpoints)
    serve(spark, topic, data_dir, stores, folder).awaitTermination()

    def delivery(store: str) -> dict[str, Column]:
        took = col(f"{store}_outcome").isin("written", "already_written")
        rows = col("rejected" if store == "quarantine" else "offers")
        return {
            "source_kind": lit(type(topic).__name__),
            "store_kind": lit(type(getattr(stores, store)).__name__),
            "batches": count_if(took),
            "messages": total(when(took, rows)),
        }

    deliveries = {store: delivery(store) for store in WRITE_ORDER}
    return aggregate_measures(batch_reports(stores.journal), "store_name", deliveries)
