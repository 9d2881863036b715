"""The command line: ``python -m offerloom COMMAND``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom import plans, streaming
from offerloom.models.boosting import BoostingSettings, apply_stages
from offerloom.models.credits import explain_margins
from offerloom.models.export import to_tree_model
from offerloom.models.registry import ModelRegistry, load_model, load_pipeline
from offerloom.models.tracing import trace_stages
from offerloom.models.trees import TreeModel
from offerloom.operators import profiling
from offerloom.operators.offers import read_wording
from offerloom.operators.preparation import complete_profiles, incomplete_profiles
from offerloom.operators.registrations import serialize_profiles
from offerloom.operators.reshaping import literal_rows
from offerloom.plans.scoring import describe_profiles
from offerloom.plans.training import train_from_export
from offerloom.schema import PROFILE_SCHEMA
from offerloom.session import build_session
from offerloom.sources.export_vetting import validate_export
from offerloom.sources.history_export import read_export_lines
from offerloom.sources.topics import open_topic
from offerloom.stores.external import open_external_stores
from offerloom.stores.offers import OfferStores
from offerloom.stores.repair import repair
from offerloom.streaming.backlog import read_rate_limited_stream
from offerloom.streaming.feed import publish_test_users
from offerloom.streaming.operations import Release, start_rollout
from offerloom.streaming.serving import serve

Arguments = argparse.Namespace

_TOPIC_HELP = "kafka://servers/name, or a folder"
_STORES_HELP = "folder of the offer table, cache, quarantine and stream state"
_MODEL_HELP = (
    "a model registry, a folder with the two model tables, or a saved MLlib pipeline"
)
_ROW_HELP = "a profile as a JSON object"
_FILL_GAPS_HELP = (
    'score incomplete registrations too, with these numbers: {"child_age": 9, ...}'
)
_SWITCH_HELP = (
    "score what arrives from TIME (ISO 8601) on with MODEL; repeatable, earliest first"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names, by default the process's own arguments."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(build_session(), arguments)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job that takes ``(spark, data_dir)`` and returns a DataFrame, by name."""
    modules = [
        importlib.import_module(entry.name)
        for package in (plans, streaming)
        for entry in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Run one job over a folder of tables."""
    job = discover_jobs()[arguments.job]
    writes = "work_dir" in inspect.signature(job).parameters
    options = {"work_dir": arguments.work_dir} if writes else {}
    _write_or_show(job(spark, arguments.data, **options), arguments.output)


def _profile(spark: SparkSession, arguments: Arguments) -> None:
    """Show the inferred schema, null counts and statistics of any CSV files with a header."""
    rows = spark.read.csv(arguments.csv, header=True, inferSchema=True, escape='"')
    rows.printSchema()
    reports = [profiling.null_counts(rows)]
    if numeric := profiling.columns_with_role(rows, "numeric"):
        reports.append(profiling.numeric_summary(rows, numeric))
    if categorical := profiling.columns_with_role(rows, "categorical"):
        reports.append(profiling.text_summary(rows, categorical))
    for report in reports:
        report.show(len(rows.columns), truncate=40)


def _vet(spark: SparkSession, arguments: Arguments) -> None:
    """Check the header of each CSV file; type the accepted files and quarantine the others."""
    verdicts = validate_export(
        read_export_lines(spark, arguments.export), arguments.into
    )
    _write_or_show(verdicts.orderBy("accepted", "file_name"), arguments.output)


def _train(spark: SparkSession, arguments: Arguments) -> None:
    """Train the eight models on a CSV export, and put them in service."""
    settings = BoostingSettings(
        trees=arguments.trees, min_node_rows=arguments.min_node_rows
    )
    train_from_export(spark, arguments.export, arguments.models, settings)
    ModelRegistry(spark, arguments.models).report("metrics").show(truncate=False)


def _release(spark: SparkSession, arguments: Arguments) -> None:
    """Put a saved model version in service, for instance to roll back."""
    ModelRegistry(spark, arguments.models).release(arguments.version)


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Send a table of profiles to a topic as registrations."""
    open_topic(arguments.topic).publish(
        serialize_profiles(spark.read.parquet(arguments.profiles))
    )


def _feed(spark: SparkSession, arguments: Arguments) -> None:
    """Send numbered test users to a topic at a steady pace."""
    topic = open_topic(arguments.topic)
    publish_test_users(
        spark, topic, arguments.row, arguments.users, arguments.per_second
    )


def _serve(spark: SparkSession, arguments: Arguments) -> None:
    """Score a topic's registrations and write each offer to the table and the cache."""
    stores = open_external_stores(
        OfferStores.in_folder(
            spark, arguments.stores, starting_from=arguments.starting_from
        ),
        arguments.cache_url,
        arguments.table_url,
        arguments.table_name,
    )
    topic = open_topic(arguments.topic)
    folder = arguments.stores
    interval = arguments.interval
    limit = arguments.batch_limit
    fill_gaps = arguments.fill_gaps
    if arguments.switch:
        releases = [Release(arguments.model, arguments.model)]
        releases += [
            Release(model, model, _parse_timestamp(time))
            for time, model in arguments.switch
        ]
        messages = read_rate_limited_stream(spark, topic, limit, folder, interval)
        checkpoint = f"{folder}/checkpoint"
        query = start_rollout(
            messages, releases, stores, checkpoint, interval, fill_gaps
        )
    else:
        query = serve(
            spark, topic, arguments.model, stores, folder, limit, interval, fill_gaps
        )
    if interval is None:
        query.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()


def _describe(spark: SparkSession, arguments: Arguments) -> None:
    """Score profiles and put each offer into words."""
    profiles = _load_profiles(spark, arguments)
    if arguments.set_aside:
        incomplete_profiles(profiles).write.parquet(arguments.set_aside)
    if arguments.stages:
        _show_stages(spark, arguments.model, complete_profiles(profiles))
    model = load_model(spark, arguments.model)
    wording = read_wording(spark.read.parquet(arguments.texts))
    _write_or_show(describe_profiles(profiles, model, wording), arguments.output)


def _trace(spark: SparkSession, arguments: Arguments) -> None:
    """Show the indexes, features, probabilities and predictions that a trained model gives."""
    profiles = complete_profiles(_load_profiles(spark, arguments))
    _write_or_show(
        trace_stages(profiles, load_pipeline(spark, arguments.model), "id"),
        arguments.output,
    )


def _explain(spark: SparkSession, arguments: Arguments) -> None:
    """Split each score of some profiles among their nine attributes."""
    model = load_model(spark, arguments.model)
    trees = model if isinstance(model, TreeModel) else to_tree_model(model)
    profiles = complete_profiles(_load_profiles(spark, arguments))
    _write_or_show(explain_margins(profiles, trees, "id"), arguments.output)


def _load_profiles(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.profiles:
        return spark.read.parquet(arguments.profiles)
    return literal_rows(spark, arguments.row, PROFILE_SCHEMA)


def _show_stages(spark: SparkSession, model_path: str, profiles: DataFrame) -> None:
    shown = set(profiles.columns)
    for name, rows in apply_stages(load_pipeline(spark, model_path), profiles):
        print(name)
        rows.select(
            "id", *[column for column in rows.columns if column not in shown]
        ).show(5, 60)
        shown.update(rows.columns)


def _get(spark: SparkSession, arguments: Arguments) -> None:
    """Show the cache entries of some users."""
    entries = OfferStores.existing(spark, arguments.stores).cache.read()
    _write_or_show(
        entries.where(col("cache_key").isin(arguments.keys)).drop("version"), None
    )


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Query the views offers, cache, quarantine and journal with Spark SQL."""
    stores = OfferStores.existing(spark, arguments.stores)
    stores.table.read().createOrReplaceTempView("offers")
    for name in ("cache", "quarantine", "journal"):
        getattr(stores, name).read().createOrReplaceTempView(name)
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _compact_cache(spark: SparkSession, arguments: Arguments) -> None:
    """Fold the cache's changes into a snapshot. Safe while the serving job runs."""
    OfferStores.existing(spark, arguments.stores).cache.compact()


def _repair(spark: SparkSession, arguments: Arguments) -> None:
    """Copy the offers that only cache or table holds to the other. Stop serving first."""
    stores = OfferStores.existing(spark, arguments.stores)
    _write_or_show(
        repair(stores.table, stores.cache).where("action <> 'none'"), arguments.output
    )


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False, vertical=len(rows.columns) > 8)


def _parse_timestamp(text: str) -> datetime:
    """An ISO 8601 time, taken as UTC unless it names a zone."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offerloom")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(handler: Callable, **required: str) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        options.set_defaults(command=handler)
        for option, meaning in required.items():
            options.add_argument(f"--{option}", required=True, help=meaning)
        return options

    run = command(_run, data="folder with the Parquet tables")
    run.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="JOB", help="%(choices)s"
    )
    run.add_argument(
        "--work-dir", help="where the job keeps what it writes; reuse it to resume"
    )

    command(_profile, csv="a CSV file, or a folder of them")

    vet = command(
        _vet, export="the CSV export", into="folder for typed rows and quarantine"
    )

    train = command(
        _train, export="the CSV export", models="folder of the model registry"
    )
    train.add_argument(
        "--trees", type=int, default=BoostingSettings.trees, help="trees per model"
    )
    train.add_argument(
        "--min-node-rows",
        type=int,
        default=BoostingSettings.min_node_rows,
        help="fewest rows of a tree node; rarer categories get no feature",
    )

    command(_release, models="folder of the model registry").add_argument("version")

    command(_publish, profiles="Parquet table of profiles", topic=_TOPIC_HELP)

    feed = command(_feed, topic=_TOPIC_HELP)
    feed.add_argument("--row", required=True, type=json.loads, help=_ROW_HELP)
    feed.add_argument("--users", type=int, default=1000)
    feed.add_argument("--per-second", type=int, default=4)

    serving = command(_serve, topic=_TOPIC_HELP, model=_MODEL_HELP, stores=_STORES_HELP)
    serving.add_argument(
        "--batch-limit", type=int, help="most messages per micro-batch"
    )
    serving.add_argument(
        "--interval", help='keep running, with a batch every e.g. "10 seconds"'
    )
    serving.add_argument(
        "--starting-from", help="data folder whose stores these continue"
    )
    serving.add_argument("--cache-url", help="write the cache to this redis:// URL")
    serving.add_argument("--table-url", help="write the table to this JDBC URL")
    serving.add_argument("--table-name", help="name of the table in that database")
    serving.add_argument(
        "--fill-gaps", type=json.loads, metavar="JSON", help=_FILL_GAPS_HELP
    )
    serving.add_argument(
        "--switch",
        nargs=2,
        action="append",
        metavar=("TIME", "MODEL"),
        help=_SWITCH_HELP,
    )

    describe = command(
        _describe, model=_MODEL_HELP, texts="Parquet table with the offer texts"
    )
    trace = command(_trace, model="a model registry, or one of its versions")
    explain = command(
        _explain, model="a model registry, or a folder with the two model tables"
    )
    for options in (describe, trace, explain):
        profiles = options.add_mutually_exclusive_group(required=True)
        profiles.add_argument("--profiles", help="Parquet table of profiles")
        profiles.add_argument(
            "--row", action="append", type=json.loads, help=f"{_ROW_HELP}; repeatable"
        )
    describe.add_argument("--set-aside", help="new folder for the incomplete profiles")
    describe.add_argument(
        "--stages",
        action="store_true",
        help="also show what each MLlib stage adds to the rows",
    )

    command(_get, stores=_STORES_HELP).add_argument(
        "keys", nargs="+", metavar="USER_ID"
    )

    sql = command(_sql, stores=_STORES_HELP)
    sql.add_argument("statement")

    command(_compact_cache, stores=_STORES_HELP)

    repairing = command(_repair, stores=_STORES_HELP)

    for options in (run, vet, describe, trace, explain, sql, repairing):
        options.add_argument(
            "--output", help="new folder for the whole result; else a preview"
        )
    return parser
