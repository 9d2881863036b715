"""Tests that the longest-match automaton's token counts match greedy WordPiece tokenization."""

import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from offerloom.llm import jobs
from offerloom.llm.token_counts import LongestMatchAutomaton, count_tokens
from offerloom.llm.vocabularies import read_word_pieces, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def pieces():
    return read_word_pieces(resolve_tokenizer_path(jobs.TOKEN_COUNT_VOCAB_FILE))


def reference_token_counts(rows, pieces):
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encodings = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    return to_sorted_tuples(
        (doc_id, len(set(enc.word_ids)), len(enc), enc.ids.count(0))
        for doc_id, enc in encodings
    )


def test_counts_match_brute_force_on_random_vocabularies():
    rng = random.Random(1)

    def generate_word(max_length: int) -> str:
        return "".join(rng.choices("abc", k=rng.randint(1, max_length)))

    for _ in range(300):
        vocabulary = {
            rng.choice(["", "##"]) + generate_word(4) for _ in range(rng.randrange(50))
        }
        automaton = LongestMatchAutomaton(vocabulary)
        for word in (generate_word(12) for _ in range(60)):
            assert automaton.count(word) == len(
                brute_force.wordpiece_tokenize(word, vocabulary) or []
            )


def test_handles_long_word_with_repeated_partial_matches():
    automaton = LongestMatchAutomaton(["a", "##a", "##" + "a" * 5000 + "b"])
    assert automaton.count("a" * 500_000) == 500_000


def test_sample_counts_match_wordpiece_tokenizer(spark, sample_dir, pieces):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    counts_df = jobs.count_document_tokens(spark, sample_dir)
    assert to_sorted_tuples(counts_df) == reference_token_counts(rows, pieces)


def test_edge_case_counts_match_wordpiece_tokenizer(spark, configure, pieces):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [*make_edge_case_documents(), (9, "##a $5+«x»… \U0001fae8\U00013000 can't")]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows).coalesce(1)), pieces
    )
    assert to_sorted_tuples(counts_df) == reference_token_counts(rows, pieces)
    assert count_tokens(documents(spark, []), pieces).collect() == []


def test_supports_plain_text_vocabulary_with_lowercasing(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##aff\n##able\n!\n")
    docs_df = documents(spark, [(1, "UnAffable! unknown")])
    counts_df = count_tokens(
        docs_df, read_word_pieces(tmp_path / "vocab.txt"), lower_case=True
    )
    assert counts_df.collect() == [(1, 3, 5, 1)]
