"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re

from offerloom.llm import jobs, pii
from tests.comparison import index_by_key
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.query_plans import get_plan_operators

CARD = "4111 1111 1111 1111"
FRAGMENTS = [
    *"..@@  --+()_aé\n\U0001f600",
    *"1 25 256 007 a.b x@y.z 10.0.0.1 +49 5550100 4111111111111111 99999999999999999999".split(),
    "+1 (202) 555-0143",
    CARD,
]


def collect_spans(spark, texts) -> list[list[tuple]]:
    rows_by_id = index_by_key(
        pii.find_personal_data(documents(spark, enumerate(texts))), "doc_id"
    )
    return [
        [tuple(span.values()) for span in rows_by_id[n]["spans"]]
        for n in range(len(texts))
    ]


def test_sample_report_matches_brute_force(spark, larger_dir):
    report = index_by_key(jobs.report_personal_data(spark, larger_dir), "doc_id")
    for doc in read_sample_rows(larger_dir, "documents"):
        spans, row = brute_force.find_pii_spans(doc["text"]), report[doc["doc_id"]]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert re.sub(",?adjoined_[^,]*", "", row["spans"]).strip(",") == serialized
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == serialized.count(kind)
            for kind in brute_force.PII_PATTERNS
        )


def test_spans_in_random_text_match_reference_patterns(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(4000)]
    texts.append("a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.2.3.4")
    for text, spans in zip(texts, collect_spans(spark, texts)):
        base_spans = [span[:3] for span in spans if span[0] in brute_force.PII_PATTERNS]
        assert base_spans == brute_force.find_pii_spans(text), text


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    cases = {
        CARD: [("card", 0.7)],
        f"Credit card: {CARD}": [("card", 1.0)],
        f"{CARD} is your order": [("card", 0.5)],
        f"card{'.' * 40}{CARD}, discarded": [("card", 0.7)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.4)],
        "to GB82 WEST 1234 5698 7654 32 BIC": [("iban", 0.8)],
        "IBAN GB83WEST12345698765432": [],
        "SSN 123-45-6789": [("ssn", 0.55)],
        "123-45-6789": [],
        "SSN 666-45-6789": [],
        "call (202) 555-0143.": [("local_phone", 0.55)],
        "call +1 (202) 555-0143": [("phone", 0.9)],
        "(202) 555-0143": [],
        "+1 202 555-0143 4111111111111111": [
            ("adjoined_phone", 0.5),
            ("adjoined_card", 0.5),
        ],
    }
    actual = [
        [(kind, score) for kind, _, _, score in spans]
        for spans in collect_spans(spark, [*cases])
    ]
    assert dict(zip(cases, actual)) == cases


def test_context_word_applies_across_adjacent_matches(spark):
    cases = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: [SSN], [SSN]",
        "SSN: 666-45-6789, 234-56-7890": "SSN: 666-45-6789, [SSN]",
        "123-45-6789, 234-56-7890 (SSN)": "[SSN], [SSN] (SSN)",
        "call (202) 555-0143, (202) 555-0144": "call [PHONE], [PHONE]",
    }
    redacted_df = pii.redact_personal_data(documents(spark, enumerate(cases)))
    assert to_sorted_tuples(redacted_df) == to_sorted_tuples(enumerate(cases.values()))


def test_context_window_is_measured_in_code_points(spark):
    cases = {}
    for char in ",€\U0001f600":
        for gap in (24, 25):
            padding, separator = char * 50, char * gap
            context_before = f"{padding}SSN 666-45-6789 {separator}234-56-7890{padding}"
            context_after = f"{padding}234-56-7890{separator} 666-45-6789 SSN{padding}"
            cases[context_before] = [("ssn", 90, 101, 0.55)] if gap == 24 else []
            cases[context_after] = [("ssn", 50, 61, 0.55)] if gap == 24 else []
    assert dict(zip(cases, collect_spans(spark, [*cases]))) == cases


def test_handles_long_character_runs_and_many_spans(spark):
    runs = [
        "a" * 10**6,
        "7" * 10**6,
        "7 " * 200_000,
        "+1" + "(" * 10**6,
        "a@b" + ".c" * 200_000,
    ]
    *empty_results, email_spans, ip_spans = collect_spans(
        spark, [*runs, "é 1.2.3.4," * 20_000]
    )
    assert empty_results == [[]] * 4 and email_spans[0][:3] == ("email", 0, 400_003)
    assert [span[1:3] for span in ip_spans] == [
        (10 * n + 2, 10 * n + 9) for n in range(20_000)
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        "\U0001f600 a@b.cd é 10.0.0.1": "\U0001f600 [EMAIL] é [IP]",
        "me@10.0.0.1.example, +10.20.30.40 5550 x": "[EMAIL], [PHONE] x",
        "+1 (202) 555-0143 10.0.0.12 4111111111111111.": "[PHONE] [IP] [CARD].",
        "é 1.2.3.4," * 600: "é [IP]," * 600,
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), *enumerate(cases, 10)])
    )
    redacted_df = pii.redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [*make_edge_case_documents(), *enumerate(cases.values(), 10)]
    assert to_sorted_tuples(redacted_df.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )


def test_edge_cases_have_no_spans_and_empty_input_returns_no_rows(spark):
    spans_df = pii.find_personal_data(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    assert to_sorted_tuples(spans_df) == to_sorted_tuples(
        (doc_id, []) for doc_id, _ in make_edge_case_documents()
    )
    assert pii.find_personal_data(documents(spark, [])).collect() == []


def test_plans_have_no_python_udf_or_shuffle(spark, sample_dir):
    docs_df = jobs.read_corpus_table(spark, sample_dir, "documents")
    for transform in (pii.find_personal_data, pii.redact_personal_data):
        assert set(get_plan_operators(transform(docs_df))) <= {
            "Scan",
            "ColumnarToRow",
            "Project",
        }
