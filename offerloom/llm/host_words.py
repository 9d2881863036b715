"""Word segmentation of hostnames, using Viterbi search under a unigram model.

The model stays in a DataFrame. Each distinct name (a run of letters in a host) is joined to it on
its substrings, so the vocabulary is neither truncated nor broadcast, and each name is segmented
once regardless of how many URLs contain it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    md5,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from offerloom.llm.texts import tokenize_for_search, iter_slices, sanitize_text
from offerloom.operators.keyed import lookup_join
from offerloom.operators.reshaping import literal_rows
from offerloom.session import materialize

MAX_WORD_LENGTH = 32

_LEXICON_PROBABILITY = 1e-4
# Out-of-vocabulary words get a small prior, multiplied by a uniform probability for each letter.
_UNKNOWN_CHANCE, _LETTER_CHANCE = 1e-6, 1 / 26
# DNS labels are limited to 63 characters; a longer run of letters is split into several names.
_NAME_PATTERN = r"\p{L}{1,63}"


def fit_unigram_model(texts: DataFrame, lexicon: Iterable[str] = ()) -> DataFrame:
    """Return log probabilities (``word, log_chance``) of the words in ``text`` and ``lexicon``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            chunk_counts = pc.value_counts(tokenize_for_search(chunk).values)
            yield pa.record_batch(chunk_counts.flatten(), ["word", "n"])

    sanitized_texts = texts.select(sanitize_text("text").alias("text"))
    partial_counts = sanitized_texts.mapInArrow(count_words, "word string, n bigint")
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 1
    lexicon_rows = [{"word": word, "chance": _LEXICON_PROBABILITY} for word in lexicon]
    return (
        counts.select("word", (col("n") / total).alias("chance"))
        .union(
            literal_rows(
                texts.sparkSession, lexicon_rows, {"word": "string", "chance": "double"}
            )
        )
        .groupBy("word")
        .agg(log(F.max("chance")).alias("log_chance"))
    )


def host_key() -> Column:
    """Hash ``host`` into a compact join key, to avoid repeating a long host for each name."""
    return unhex(md5("host")).alias("host_key")


def segment_hosts(hosts: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return ``host_key, host_words`` for each distinct ``host`` that contains a letter."""
    names = regexp_extract_all(lower("host"), lit(_NAME_PATTERN), 0)
    distinct_hosts = hosts.select(host_key(), "host").distinct()
    exploded_names = materialize(
        distinct_hosts.select("host_key", posexplode(names).alias("place", "name"))
    )
    candidates = (
        exploded_names.select("name")
        .distinct()
        .withColumn("word", _explode_substrings(col("name")))
    )
    vocab_entry = when(col("log_chance").isNotNull(), struct("word", "log_chance"))
    segmented_names = (
        lookup_join(candidates, unigrams, ["word"])
        .groupBy("name")
        .agg(map_from_entries(collect_list(vocab_entry)).alias("known"))
        .select("name", _segment_names("name", "known").alias("words"))
    )
    ordered_words = sort_array(collect_list(struct("place", "words")))["words"]
    joined = lookup_join(exploded_names, segmented_names, ["name"])
    return joined.groupBy("host_key").agg(flatten(ordered_words).alias("host_words"))


def segment_name(name: str, log_probs: Mapping[str, float]) -> list[str]:
    """Return the most probable segmentation of ``name``, breaking ties by longest last word."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = [
            (best[start][0] - word_log_prob(name[start:end], log_probs), start)
            for start in range(end)
        ]
        best.append(min(candidates))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def word_log_prob(word: str, log_probs: Mapping[str, float]) -> float:
    """Return a word's log probability, with a length-based fallback if it is out of vocabulary."""
    if word in log_probs:
        return log_probs[word]
    return math.log(_UNKNOWN_CHANCE) + len(word) * math.log(_LETTER_CHANCE)


def _explode_substrings(name: Column) -> Column:
    def substrings_from(start: Column) -> Column:
        max_length = least(length(name) - start + 1, lit(MAX_WORD_LENGTH))
        return transform(sequence(lit(1), max_length), lambda n: substr(name, start, n))

    substrings_by_start = transform(sequence(lit(1), length(name)), substrings_from)
    return explode(array_distinct(flatten(substrings_by_start)))


def _segment_names(name_col: str, log_probs_col: str) -> Column:
    @arrow_udf("array<string>")
    def segment_udf(names: pa.Array, log_prob_maps: pa.Array) -> pa.Array:
        rows = zip(names.to_pylist(), log_prob_maps.to_pylist())
        return pa.array(
            [segment_name(name, dict(entries)) for name, entries in rows],
            pa.list_(pa.string()),
        )

    return segment_udf(name_col, log_probs_col)
