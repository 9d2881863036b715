"""URL filtering with explicit allow/block rules, falling back to naive Bayes over URL tokens.

``tokenize_urls`` segments hosts into words, ``fit_url_model`` trains on labelled URLs, and
``classify_urls`` applies the rules and the model. If no labels exist, ``label_by_seed_words``
generates weak labels, and the model learns the words that co-occur with the seeds. Counts and
weights are DataFrames of any size. Joins broadcast them if they are small, or else salt hot keys.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    lit,
    log,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from offerloom.llm.host_words import host_key, segment_hosts
from offerloom.llm.texts import sanitize_text
from offerloom.operators.keyed import size_aware_lookup_join
from offerloom.session import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pornography, pill sales, spam or piracy.
SEED_WORDS = (
    "bets betting casino casinos gambling jackpot lottery poker roulette slots "
    "adult camgirls escort escorts hentai porn porno xxx "
    "cialis pills viagra "
    "ads adserver clickbait payday phishing spam "
    "keygen warez"
).split()
# Benign words that are common in hostnames, regardless of page language.
COMMON_HOST_WORDS = (
    "app best blog book buy cheap city club com daily deal easy example farm fast free game games "
    "group home info life link live mail market media mobile net news now online org play pro real "
    "shop site sport store tech top track travel video web wiki win world www"
).split()


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes parameters: the prior log odds of blocking and a ``weight`` per ``token``."""

    prior: float
    weights: DataFrame


def tokenize_urls(pages: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return ``page_id, host, path, tokens`` for each row of ``pages`` (``page_id``, ``url``).

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. Tokens are the host words followed by the
    path words, with each path word prefixed by a slash. Null and duplicate ids are preserved, other
    columns are ignored, and empty input gives empty output.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed_urls = urls.select("*", host_key())
    path_words = regexp_extract_all(lower("path"), lit(r"\p{L}+"), 0)
    tokens = concat(
        coalesce("host_words", array()),
        transform(path_words, lambda word: concat(lit("/"), word)),
    )
    joined = size_aware_lookup_join(
        keyed_urls, segment_hosts(urls, unigrams), ["host_key"]
    )
    return materialize(joined.select(*urls.columns, tokens.alias("tokens")))


def label_by_seed_words(
    urls: DataFrame, seeds: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Add a ``blocked`` label to tokenized URLs, true if any host word is in ``seeds``."""
    return urls.withColumn("blocked", arrays_overlap("tokens", lit(list(seeds))))


def fit_url_model(labelled: DataFrame, smoothing: float = 0.1) -> UrlModel:
    """Fit multinomial naive Bayes on the ``tokens`` and ``blocked`` columns of tokenized URLs.

    URLs are deduplicated by tokens and label, so large sites do not dominate through repetition.
    Each token gets a pseudocount of ``smoothing``, split in proportion to class size, so unseen
    tokens have zero weight. Rows with null labels are ignored. If no URL is labelled as blocked,
    the model blocks nothing.
    """
    examples = materialize(labelled.select("tokens", "blocked").dropna().distinct())
    class_sizes = (
        examples.groupBy("blocked").agg(F.count("*"), F.sum(size("tokens"))).collect()
    )
    url_counts = {False: 0, True: 0} | {
        blocked: count for blocked, count, _ in class_sizes
    }
    token_counts = {False: 1, True: 1} | {
        blocked: total or 1 for blocked, _, total in class_sizes
    }

    def likelihood(blocked: bool) -> Column:
        occurrences = count_if(col("blocked") == blocked)
        return occurrences / token_counts[blocked] + smoothing / sum(
            token_counts.values()
        )

    weights = (
        examples.select(explode("tokens").alias("token"), "blocked")
        .groupBy("token")
        .agg(log(likelihood(True) / likelihood(False)).alias("weight"))
    )
    return UrlModel(math.log((url_counts[True] + 1) / (url_counts[False] + 1)), weights)


def classify_urls(
    urls: DataFrame, model: UrlModel, rules: Sequence[Rule] = (), threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, score, tokens`` for each tokenized URL.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a
    URL is blocked when its ``score``, the predicted probability, exceeds ``threshold``. A URL with
    no tokens is scored with the prior probability.
    """
    keyed_urls = urls.withColumn("bag", unhex(md5(concat_ws(" ", "tokens"))))
    token_bags = keyed_urls.select("bag", "tokens").distinct()
    tokens = token_bags.select("bag", explode("tokens").alias("token"))
    # Sum as decimals so the result does not depend on aggregation order.
    weight_sums = (
        size_aware_lookup_join(tokens, model.weights, ["token"])
        .groupBy("bag")
        .agg(
            F.sum(col("weight").cast("decimal(18,9)")).cast("double").alias("evidence")
        )
    )
    score = 1 / (1 + exp(-model.prior - coalesce("evidence", lit(0.0))))
    rule = _longest_matching_rule(rules)
    verdict = coalesce(rule["verdict"], when(score > threshold, BLOCK).otherwise(ALLOW))
    return size_aware_lookup_join(keyed_urls, weight_sums, ["bag"]).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        score.alias("score"),
        "tokens",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
