"""Corpus pipeline that filters, deduplicates, redacts and packs raw documents for training.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the columns of ``docs``, which must include ``doc_id`` and
``text``. Null text is treated as empty and remains null. Rows with null or duplicate ids are
processed like any other row, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from offerloom.llm import decontamination, jobs, pii, simhash, toxicity
from offerloom.session import job_dir
from offerloom.sources.tables import repartition_if_small
from offerloom.stores.folder import Folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are toxic."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, docs, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id per group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, jobs.build_benchmark_index(spark, data_dir)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if the column exists."""
    redacted_df = pii.redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the final stage's output.

    Each stage's output is written atomically as Parquet to a directory named after the stage, then
    read back as the next input. Rerun with the same ``work_dir`` to skip completed stages.
    """
    work_folder = Folder(spark, job_dir(spark, "corpus_pipeline", work_dir))
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_folder = work_folder / name
        if not output_folder.exists():
            with work_folder.publishing(name) as staging_folder:
                stage(spark, docs, sf_dir).write.parquet(staging_folder.path)
        output_df = spark.read.parquet(output_folder.path)
        docs = repartition_if_small(output_df, output_folder.path, ["doc_id"])
    return output_df
