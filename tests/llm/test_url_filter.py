"""Tests for hostname word segmentation and URL classification. All hosts are synthetic."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, expr

from offerloom.llm import jobs, url_filter
from offerloom.llm.host_words import segment_name, fit_unigram_model, word_log_prob
from offerloom.llm.url_filter import fit_url_model, classify_urls, tokenize_urls
from offerloom.session import materialize
from tests.comparison import index_by_key, records
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    pages,
    with_conflicting_columns,
)

UNSAFE_WORDS = "casino bets lucky bonus spin".split()
SAFE_WORDS = "garden roads school river alphabets recipes".split()
NEUTRAL_WORDS = "best my online world daily".split()


@pytest.fixture(scope="module")
def unigrams(spark):
    texts = [
        None,
        "",
        " ".join(UNSAFE_WORDS + SAFE_WORDS + NEUTRAL_WORDS).title(),
        "alpha ro",
    ]
    return materialize(
        fit_unigram_model(documents(spark, enumerate(texts)), ["ads", "test"])
    )


def run_url_tokenizer(spark, unigrams, urls):
    return tokenize_urls(
        pages(spark, [(n, url, None) for n, url in enumerate(urls)]), unigrams
    )


def test_viterbi_finds_optimal_segmentation():
    rng = random.Random(1)

    def generate_word(max_length: int) -> str:
        return "".join(rng.choices("abc", k=rng.randint(1, max_length)))

    for _ in range(200):
        log_probs, name = {
            generate_word(3): -rng.uniform(1, 15) for _ in range(12)
        }, generate_word(8)
        separator_combos = product(("", " "), repeat=len(name))
        segmentations = [
            "".join(map(str.__add__, name, separators)).split()
            for separators in separator_combos
        ]
        scores = {
            tuple(words): sum(word_log_prob(w, log_probs) for w in words)
            for words in segmentations
        }
        assert scores[tuple(segment_name(name, log_probs))] == pytest.approx(
            max(scores.values())
        )


def test_segments_hosts_without_splitting_words(spark, unigrams):
    expected = {
        "https://BestOnlineCasino24.test/Sign-Up/7?a=b": "best online casino test /sign /up",
        "http://myroads-alphabets.test": "my roads alphabets test",
        "http://qwxzybets.test/": "qwxzy bets test",
    }
    actual = run_url_tokenizer(spark, unigrams, expected).orderBy("page_id").collect()
    assert [" ".join(row["tokens"]) for row in actual] == list(expected.values())


def test_naive_bayes_matches_reference_and_classifies_held_out_hosts_under_skew(
    awkward_session, unigrams
):
    rng = random.Random(2)
    topics = [
        UNSAFE_WORDS if page_id % 4 == 0 else SAFE_WORDS for page_id in range(200)
    ]
    hosts = [
        "".join([*rng.sample(NEUTRAL_WORDS, 2), *rng.sample(topic, 2)])
        for topic in topics
    ]
    urls = [
        f"https://{host}.test/{rng.choice(NEUTRAL_WORDS)}"
        for host in hosts + ["river"] * 100
    ]
    urls_df = run_url_tokenizer(awkward_session, unigrams, urls)
    labelled_df = urls_df.where("page_id >= 60").withColumn(
        "blocked", expr("page_id % 4 = 0")
    )
    labelled_df = labelled_df.withColumn(
        "blocked", col("blocked") & (col("page_id") < 200)
    )
    predictions = index_by_key(
        classify_urls(urls_df, fit_url_model(labelled_df)), "page_id"
    )
    assert all(
        (predictions[n]["verdict"] == "block") == (n % 4 == 0) for n in range(60)
    )

    examples = {(tuple(row["tokens"]), row["blocked"]) for row in records(labelled_df)}
    urls_by_class = [
        [tokens for tokens, blocked in examples if blocked == label]
        for label in (False, True)
    ]
    counts_by_class = [
        Counter(token for tokens in class_urls for token in tokens)
        for class_urls in urls_by_class
    ]
    smoothing = 0.1 / sum(counts.total() for counts in counts_by_class)
    for row in predictions.values():
        allow_score, block_score = (
            (len(class_urls) + 1)
            * math.prod(
                counts[token] / counts.total() + smoothing for token in row["tokens"]
            )
            for class_urls, counts in zip(urls_by_class, counts_by_class)
        )
        assert row["score"] == pytest.approx(block_score / (allow_score + block_score))


def test_longest_rule_takes_precedence_and_edge_case_urls_are_classified(
    spark, unigrams
):
    long_name = "x" * 5_000 + ".x" * 50_000
    expected = {
        "http://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/#top": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.net:80/": ("É.net:80", "/", None, "allow"),
        "x://casino.org/fr/\nhttp://b": (
            "casino.org",
            "/fr/\nhttp://b",
            "org/fr/",
            "allow",
        ),
        "x://mycasino.org/": ("mycasino.org", "/", None, "block"),
        f"http://{long_name}/{long_name}": (long_name, f"/{long_name}", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        pages(spark, [(None, url, None) for url in expected] * 2)
    )
    urls_df = tokenize_urls(pages_df, unigrams)
    classified_df = classify_urls(
        urls_df, fit_url_model(url_filter.label_by_seed_words(urls_df)), jobs.URL_RULES
    )
    actual_df = classified_df.select("host", "path", "rule", "verdict")
    assert to_sorted_tuples(actual_df) == to_sorted_tuples([*expected.values()] * 2)


def test_empty_model_blocks_nothing_and_empty_input_returns_no_rows(spark):
    unigrams = fit_unigram_model(documents(spark, []))
    empty_df, urls_df = (
        run_url_tokenizer(spark, unigrams, urls)
        for urls in ([], ["http://casino.test/"])
    )
    model = fit_url_model(url_filter.label_by_seed_words(empty_df))
    assert classify_urls(empty_df, model).collect() == []
    assert classify_urls(urls_df, model).first()["verdict"] == "allow"


def test_sample_spam_hosts_are_blocked_when_no_rule_matches(spark, larger_dir):
    unmatched_rows = records(
        jobs.judge_page_urls(spark, larger_dir).where("rule IS NULL")
    )
    # In this sample, the spam hosts are the ones with a hyphen.
    verdicts = {("-" in row["host"], row["verdict"]) for row in unmatched_rows}
    assert verdicts == {(True, "block"), (False, "allow")}
