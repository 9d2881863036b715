"""Tests for benchmark leak detection. The benchmark items and documents are synthetic."""

import math
import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from offerloom.llm import decontamination, jobs
from offerloom.llm.decontamination import LeakRule, index_benchmark
from offerloom.operators.reshaping import literal_rows
from tests.comparison import index_by_key
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.query_plans import get_plan_operators

QUESTION = (
    "Which river runs through the old town of Velmora before it reaches the grey sea?"
)
ANSWER = "The Ostrel, which rises in the hills above the salt mines of Karvin."


def items(spark, rows):
    schema = {"item_id": "bigint", "question": "string", "answer": "string"}
    return literal_rows(spark, [dict(zip(schema, row)) for row in rows], schema)


def test_sample_leaks_match_substring_search(spark, larger_dir):
    actual = index_by_key(jobs.find_benchmark_leaks(spark, larger_dir), "doc_id")
    benchmark = read_sample_rows(larger_dir, "benchmark")
    for doc in read_sample_rows(larger_dir, "documents"):
        expected_ids = [
            item["item_id"] for item in benchmark if item["text"] in doc["text"]
        ]
        assert [leak["item_id"] for leak in actual[doc["doc_id"]]["leaks"]] == sorted(
            expected_ids
        )
        assert actual[doc["doc_id"]]["contaminated"] == bool(expected_ids)
    assert any(row["contaminated"] for row in actual.values())


def test_retrieval_matches_brute_force_bm25(spark):
    rng = random.Random(1)
    texts = [rng.choices("abcdefgh", k=rng.randint(0, 10)) for _ in range(40)]
    docs = [rng.choices("abcdefghxy", k=rng.randrange(70)) for _ in range(40)]
    term_freqs = [Counter(pairwise(words)) for words in texts]
    avg_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def bm25(query, tf: Counter) -> float:
        score = 0.0
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_length)
        for term in set(query) & set(tf):
            doc_freq = sum(term in item_tf for item_tf in term_freqs)
            idf = math.log(1 + (len(term_freqs) - doc_freq + 0.5) / (doc_freq + 0.5))
            score += idf * tf[term] * 2.2 / (tf[term] + length_norm)
        return score

    scores = {
        (doc, start // 10, item): bm25(pairwise(words[start : start + 20]), tf)
        / bm25(tf, tf)
        for doc, words in enumerate(docs)
        for start in range(0, max(len(words) - 10, 1), 10)
        for item, tf in enumerate(term_freqs)
        if tf
    }
    rows = [(item_id, " ".join(words), None) for item_id, words in enumerate(texts)]
    index = index_benchmark(
        items(spark, rows), LeakRule(min_relevance=0.41, stride_words=10)
    )
    retrieved = index.retrieve(pa.array(map(" ".join, docs)))
    actual = {
        (doc, passage, item): relevance
        for doc, passage, _, item, relevance in retrieved
    }
    assert actual == pytest.approx(
        {key: score for key, score in scores.items() if score >= 0.41}
    )


def test_detects_leaks_by_question_and_answer_overlap(spark):
    rng = random.Random(2)
    words = f"{QUESTION} {ANSWER}".split()
    cases = {
        f"{QUESTION}\n{ANSWER}".upper().replace(" ", " - "): [(1.0, 1.0)],
        QUESTION: [(1.0, 0.0)],
        ANSWER: [(0.0, 1.0)],
        f"{QUESTION.replace('Velmora', 'Tarn')} {generate_text(rng, 9)} {ANSWER}": [
            (14 / 15, 1.0)
        ],
        " ".join(words[:8]): [],
        " x ".join(map(" ".join, pairwise(words))): [],
    }
    texts = [
        f"{generate_text(rng, 300)} {case} {generate_text(rng, 300)}" for case in cases
    ]
    index = index_benchmark(items(spark, [(7, QUESTION, ANSWER)]))
    leaks_df = decontamination.find_leaks(
        documents(spark, enumerate(texts)), index
    ).orderBy("doc_id")
    overlaps = [
        [tuple(leak)[3:] for leak in row["leaks"]] for row in leaks_df.collect()
    ]
    assert overlaps == list(cases.values())


def test_long_item_fully_matches_at_any_offset(spark):
    rng = random.Random(3)
    item = generate_text(rng, 150)
    index = index_benchmark(items(spark, [(1, item, ""), (2, QUESTION, ANSWER)]))
    texts = [
        f"{generate_text(rng, offset)} {item} {generate_text(rng, offset % 3)}"
        for offset in range(320)
    ]
    for (leak,) in index.leaks(pa.array(texts)).to_pylist():
        assert (leak["item_id"], leak["relevance"], leak["question_overlap"]) == (
            1,
            1.0,
            1.0,
        )


def test_low_question_overlap_requires_contiguous_match(spark):
    words = generate_text(random.Random(4), 50).split()
    index = index_benchmark(items(spark, [(1, " ".join(words), "")]))
    contiguous = " ".join(words[20:33])
    fragmented = " ".join([*words[:9], "x", *words[20:29]])
    actual = index.leaks(pa.array([contiguous, fragmented])).to_pylist()
    assert [[leak["question_overlap"] for leak in leaks] for leaks in actual] == [
        [13 / 50],
        [],
    ]


@pytest.mark.parametrize("length", [120, 300])
def test_detects_question_or_contiguous_match_regardless_of_item_length(spark, length):
    words = [f"w{i}" for i in range(length)]
    index = index_benchmark(
        items(spark, [(1, " ".join(words[:20]), " ".join(words[20:]))])
    )
    positives = [
        words[:20],
        words[5:15],
        *(words[i : i + 13] for i in range(length - 12)),
    ]
    actual = index.leaks(
        pa.array(map(" ".join, [*positives, words[:9], words[50:62]]))
    ).to_pylist()
    assert [len(leaks) for leaks in actual] == [1] * len(positives) + [0, 0]


@pytest.mark.parametrize("vocabulary", [30, 3000])
def test_leaks_match_brute_force_verification(spark, vocabulary):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(vocabulary)]
    sizes = [
        (20, 100),
        (280, 20),
        (150, 1),
        (300, 0),
        (0, 120),
        (6, 200),
        (30, 29),
        (4, 3),
    ]
    benchmark = [[rng.choices(words, k=size) for size in pair] for pair in sizes * 2]

    def find_overlap(item: list[str], text: str, n: int) -> set[int]:
        starts = range(len(item) - n + 1)
        match_starts = [
            i for i in starts if f" {' '.join(item[i : i + n])} " in f" {text} "
        ]
        return {i + offset for i in match_starts for offset in range(n)}

    def is_leaked(question: list[str], answer: list[str], text: str) -> bool:
        item = question + answer
        hits = find_overlap(item, text, 3)
        q_hits = sum(i < len(question) for i in hits)
        half_match = (
            2 * q_hits >= len(question) > 0
            or 2 * (len(hits) - q_hits) >= len(answer) > 0
        )
        return len(hits) >= min(10, len(item)) and (
            half_match or bool(find_overlap(item, text, 13))
        )

    def sample_excerpts() -> str:
        question, answer = rng.choice(benchmark)
        item = question + answer
        size = rng.choice([3, 4, 10, 12, 13])
        source = rng.choice([item, item[:22], item[-22:]])
        starts = rng.choices(range(len(source)), k=18 // size)
        return " x ".join(" ".join(source[start : start + size]) for start in starts)

    texts = [sample_excerpts() for _ in range(300)]
    expected = [
        [i for i, item in enumerate(benchmark) if is_leaked(*item, text)]
        for text in texts
    ]
    rows = [(i, *map(" ".join, item)) for i, item in enumerate(benchmark)]
    actual = index_benchmark(items(spark, rows)).leaks(pa.array(texts)).to_pylist()
    assert [[leak["item_id"] for leak in leaks] for leaks in actual] == expected
    assert any(expected) and not all(expected)


def test_handles_edge_case_documents_and_items(spark):
    edge_case_items = [(1, None, None), (2, "one", ""), *[(None, QUESTION, None)] * 2]
    index = index_benchmark(with_conflicting_columns(items(spark, edge_case_items)))
    contaminated = [
        (None, QUESTION),
        (6, f"{make_edge_case_documents()[3][1]} {QUESTION}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents() + contaminated)
    )
    clean_df = decontamination.drop_contaminated(docs_df, index)
    assert clean_df.columns == docs_df.columns and "Exchange" not in get_plan_operators(
        clean_df
    )
    assert to_sorted_tuples(clean_df.select("doc_id", "text")) == to_sorted_tuples(
        make_edge_case_documents()
    )
    leaks_df = decontamination.find_leaks(docs_df, index).where("contaminated")
    assert to_sorted_tuples(leaks_df.select("doc_id", "leaks.item_id")) == [
        (6, [None]),
        (None, [None]),
    ]
    assert decontamination.find_leaks(documents(spark, []), index).collect() == []


def test_empty_benchmark_keeps_all_rows_and_oversized_benchmark_raises(spark):
    docs_df = documents(spark, make_edge_case_documents())
    clean_df = decontamination.drop_contaminated(
        docs_df, index_benchmark(items(spark, []))
    )
    assert clean_df.count() == docs_df.count()
    with pytest.raises(ValueError, match="max_bytes"):
        index_benchmark(items(spark, [(1, QUESTION, ANSWER)]), max_bytes=100)


def test_splits_text_into_question_and_answer(spark):
    cases = {
        "Is it? Or not? No. Never.": ("Is it? Or not?", "No. Never."),
        "Take 2.5 cups. Stir. Bake it.\n": ("Take 2.5 cups. Stir.", "Bake it."),
        "Two plus two\nFour": ("Two plus two", "Four"),
        "Just asking?": ("Just asking?", ""),
        None: ("", ""),
    }
    split_df = decontamination.split_question_answer(
        documents(spark, enumerate(cases)).toDF("item_id", "text")
    )
    assert split_df.orderBy("item_id").drop("item_id").collect() == list(cases.values())
