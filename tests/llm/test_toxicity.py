"""Tests for nearest-neighbour toxicity scoring. Nonsense words stand in for real insults."""

import math
import random
import zlib
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pytest

from offerloom.llm import jobs, toxicity
from offerloom.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from offerloom.operators.reshaping import literal_rows
from tests.comparison import index_by_key, records
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

INSULTS = "blorx grexx snarq twonk vlurg wuzzk".split()
NUM_LABELLED_DOCS = 300


def make_labels_df(spark, rows):
    labels = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows]
    return literal_rows(spark, labels, {"doc_id": "bigint", "toxic": "int"})


@pytest.fixture(scope="module")
def texts():
    """Generate texts where every fifth is toxic and some long clean ones quote a single insult."""
    rng = random.Random(1)

    def make_text(doc_id: int) -> str:
        if doc_id % 5 == 0:
            insults = rng.choices(INSULTS, k=rng.randint(3, 6))
            return f"{generate_text(rng, rng.randint(20, 90))} {' '.join(insults)}"
        if doc_id % 23 == 0:
            return f"{generate_text(rng, 900)} {rng.choice(INSULTS)}"
        return generate_text(rng, rng.randint(20, 90))

    return [make_text(doc_id) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels_df = make_labels_df(
        spark, [(n, int(n % 5 == 0)) for n in range(NUM_LABELLED_DOCS)]
    )
    return fit_toxicity(documents(spark, enumerate(texts)), labels_df)


def test_held_out_sample_meets_recall_precision_and_calibration_targets(
    spark, largest_dir
):
    scored = index_by_key(jobs.score_document_toxicity(spark, largest_dir), "doc_id")
    assert len(scored) == len(read_sample_rows(largest_dir, "documents"))
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)

    labelled = [
        scored[row["doc_id"]] | row for row in read_sample_rows(largest_dir, "labels")
    ]
    held_out = [row for row in labelled if row["held_out"]]
    assert fmean(row["predicted"] for row in held_out if row["toxic"]) >= 0.9
    assert fmean(row["toxic"] for row in held_out if row["predicted"]) >= 0.95
    assert fmean(row["score"] - row["toxic"] for row in held_out) == pytest.approx(
        0, abs=0.02
    )
    neighbour_ids = {
        neighbour["doc_id"]
        for row in scored.values()
        for neighbour in row["neighbours"]
    }
    assert not any(scored[doc_id]["held_out"] for doc_id in neighbour_ids)


def test_neighbours_match_brute_force_cosine_similarity(spark, texts, model):
    vocabulary = set(model.space.words.to_pylist())
    term_counts = [Counter(text.split()) for text in texts]
    assert vocabulary >= set(INSULTS)
    idf = {
        w: 1 + math.log(401 / (1 + sum(w in counts for counts in term_counts)))
        for w in vocabulary
    }

    def vectorize(counts: Counter) -> dict[str, float]:
        weights = {
            w: (1 + math.log(counts[w])) * idf[w] for w in vocabulary & set(counts)
        }
        oov_count = sum(
            count for word, count in counts.items() if word not in vocabulary
        )
        norm = math.sqrt(sum(weight**2 for weight in weights.values()) + oov_count)
        return {word: weight / norm for word, weight in weights.items()}

    vectors = [vectorize(counts) for counts in term_counts]
    for row in records(score_toxicity(documents(spark, enumerate(texts)), model)):
        query = vectors[row["doc_id"]]
        cosines = [
            sum(query[w] * vector.get(w, 0) for w in query)
            for vector in vectors[:NUM_LABELLED_DOCS]
        ]
        top_cosines = sorted(filter(None, cosines), reverse=True)[:5]
        assert [
            neighbour["cosine"] for neighbour in row["neighbours"]
        ] == pytest.approx(top_cosines)
        assert [
            cosines[neighbour["doc_id"]] for neighbour in row["neighbours"]
        ] == pytest.approx(top_cosines)
        assert set(row["words"]) <= query.keys()


def test_drops_unseen_toxic_texts_and_keeps_quotes_and_edge_cases(spark, texts, model):
    unseen = list(enumerate(texts))[NUM_LABELLED_DOCS:]
    docs_df = with_conflicting_columns(
        documents(spark, unseen + make_edge_case_documents())
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    expected = [row for row in unseen if row[0] % 5] + make_edge_case_documents()
    assert to_sorted_tuples(filtered_df.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )


def test_long_texts_are_flagged_for_repeated_insults_but_not_a_single_quote(model):
    rng = random.Random(2)
    filler = generate_text(rng, 59)

    def make_toxic_text(num_words: int) -> str:
        return " ".join(
            f"{filler} {rng.choice(INSULTS)}" for _ in range(num_words // 60)
        )

    clean = " ".join([filler] * 4000)
    batch = [
        make_toxic_text(3000),
        make_toxic_text(500_000),
        f"{clean} {make_toxic_text(900)}",
        f"{clean} {INSULTS[0]}",
    ]
    short_score, long_score, suffix_score, quote_score = (
        model.verdicts(pa.array(batch)).field("score").to_pylist()
    )
    assert long_score == pytest.approx(short_score, abs=0.01)
    assert min(long_score, suffix_score) >= toxicity.THRESHOLD > quote_score


def test_sampling_and_scores_are_independent_of_ids_and_partitioning(spark, texts):
    def fit_and_score(remap_id, num_partitions: int):
        rows = [(remap_id(n), text) for n, text in enumerate(texts)]
        docs_df = documents(spark, rows).repartition(num_partitions)
        labels_df = make_labels_df(
            spark, [(remap_id(n), int(n % 5 == 0)) for n in range(NUM_LABELLED_DOCS)]
        )
        fitted_model = fit_toxicity(
            docs_df, labels_df, ToxicitySettings(max_examples=150)
        )
        assert len(fitted_model.doc_ids) == 150
        scored = index_by_key(score_toxicity(docs_df, fitted_model), "doc_id")
        return [scored[doc_id]["score"] for doc_id, _ in rows]

    assert fit_and_score(lambda n: n, 1) == fit_and_score(lambda n: -7 * n, 3)


def test_fit_deduplicates_texts_and_ignores_invalid_labels(spark):
    rows = make_edge_case_documents() + [(n, "blorx") for n in range(10, 40)]
    labels = [
        (None, 1),
        (3, None),
        (1, 0),
        (2, 0),
        (5, 0),
        (5, 1),
        (99, 1),
        (10, 0),
        (11, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    fitted_model = fit_toxicity(docs_df, make_labels_df(spark, labels))
    assert dict(zip(fitted_model.doc_ids, fitted_model.toxic)) == {
        1: False,
        5: True,
        10: True,
    }
    assert score_toxicity(docs_df, fitted_model).where(
        "score BETWEEN 0 AND 1"
    ).count() == len(rows)


def test_many_toxic_near_duplicates_do_not_change_feature_vocabulary(
    spark, texts, model
):
    near_duplicates = [(1000 + n, f"{texts[0]} copy{n}") for n in range(200)]
    labels = [(n, int(n % 5 == 0)) for n in range(NUM_LABELLED_DOCS)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    fitted_model = fit_toxicity(
        documents(spark, [*enumerate(texts), *near_duplicates]),
        make_labels_df(spark, labels),
    )
    assert set(fitted_model.space.words.to_pylist()) == set(
        model.space.words.to_pylist()
    )


def test_fit_drops_near_duplicates_but_keeps_texts_sharing_a_passage(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 100)
    distinct_texts = [f"{passage} {generate_text(rng, 60)}" for _ in range(40)]
    rows = [
        *enumerate(distinct_texts),
        *((100 + n, f"{distinct_texts[0]} copy{n}") for n in range(20)),
    ]
    fitted_model = fit_toxicity(
        documents(spark, rows), make_labels_df(spark, [(n, 0) for n, _ in rows])
    )
    assert sorted(n if n < 100 else 0 for n in fitted_model.doc_ids) == list(range(40))


def test_empty_model_drops_nothing_and_empty_input_returns_no_rows(spark):
    fitted_model = fit_toxicity(documents(spark, []), make_labels_df(spark, []))
    docs_df = documents(spark, make_edge_case_documents())
    assert toxicity.drop_toxic(docs_df, fitted_model).count() == docs_df.count()
    assert score_toxicity(documents(spark, []), fitted_model).collect() == []


def test_rejects_index_exceeding_max_index_bytes(spark, texts):
    labels_df = make_labels_df(
        spark, [(n, int(n % 5 == 0)) for n in range(NUM_LABELLED_DOCS)]
    )
    settings = ToxicitySettings(max_index_bytes=100)
    with pytest.raises(ValueError, match="max_index_bytes"):
        fit_toxicity(documents(spark, enumerate(texts)), labels_df, settings)
