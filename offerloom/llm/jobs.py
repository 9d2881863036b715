"""Jobs that process a corpus directory, each a function of ``(spark, data_dir)``.

The directory contains Parquet tables: ``documents`` (``doc_id``, ``text``), ``pages`` (``page_id``,
``url``, ``html``), ``labels`` (``doc_id``, ``toxic``) and ``benchmark`` (``item_id``, ``text``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
)

from offerloom.llm import (
    decontamination,
    fingerprints,
    html_text,
    packing,
    pii,
    simhash,
    token_counts,
    toxicity,
    url_filter,
    warc,
)
from offerloom.llm.host_words import fit_unigram_model
from offerloom.llm.url_filter import ALLOW, BLOCK, Rule
from offerloom.llm.vocabularies import read_word_pieces, resolve_tokenizer_path
from offerloom.session import job_dir
from offerloom.sources.tables import repartition_if_small, table_path

TOKEN_COUNT_VOCAB_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a table in the corpus directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small inputs to use all cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return repartition_if_small(
        documents, table_path(data_dir, "documents"), ["doc_id"]
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web pages, repartitioning small inputs to use all cores."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return repartition_if_small(pages, table_path(data_dir, "pages"), ["page_id"])


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split used for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled ``docs``, excluding the holdout split."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.where(~is_held_out()))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and supporting evidence."""
    docs = read_documents(spark, data_dir)
    return toxicity.score_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "words",
        "neighbours",
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = html_text.extract_main_texts(read_pages(spark, data_dir))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def build_benchmark_index(
    spark: SparkSession, data_dir: str
) -> decontamination.BenchmarkIndex:
    """Build the decontamination index from the ``benchmark`` table."""
    items = decontamination.split_question_answer(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.index_benchmark(items)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the test items that leaked into each."""
    index = build_benchmark_index(spark, data_dir)
    return decontamination.find_leaks(read_documents(spark, data_dir), index)


def archive_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read back its records without payloads."""
    archive_dir = job_dir(spark, "archive_pages", work_dir)
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir, with_payloads=False)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's chunk fingerprint for downstream containment scoring."""
    fingerprinted_docs = fingerprints.with_fingerprints(read_documents(spark, data_dir))
    return fingerprinted_docs.select("doc_id", "fingerprint")


def judge_page_urls(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = URL_RULES
) -> DataFrame:
    """Classify each page URL as allowed or blocked, fitting host segmentation on the page text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select(regexp_replace("html", "<[^<>]*+>", " ").alias("text"))
    unigrams = fit_unigram_model(
        texts, url_filter.SEED_WORDS + url_filter.COMMON_HOST_WORDS
    )
    urls = url_filter.tokenize_urls(pages, unigrams)
    model = url_filter.fit_url_model(url_filter.label_by_seed_words(urls))
    return url_filter.classify_urls(urls, model, rules)


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and subword tokens, to budget a training run."""
    vocab = read_word_pieces(
        resolve_tokenizer_path(TOKEN_COUNT_VOCAB_FILE, tokenizer_dir)
    )
    return token_counts.count_tokens(read_documents(spark, data_dir), vocab)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequence packing plan for all documents."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign document chunks to 4,096-token sequences, replacing token ids with a checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    chunks = packing.tokenize_and_split(docs, tokenizer_path, EOD_TOKEN_ID)
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (16 hex digits) and its near-duplicate group's lowest id."""
    groups = simhash.group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the high-confidence kinds."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ],
        sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        col("spans.score").alias("scores"),
    )
