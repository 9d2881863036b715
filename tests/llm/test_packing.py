"""Tests that packing preserves all tokens, respects sequence capacity and minimizes padding."""

import json
import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from offerloom.llm import jobs, packing, texts
from offerloom.llm.bin_search import best_fit_decreasing, improve_by_swaps
from offerloom.llm.vocabularies import resolve_tokenizer_path
from tests.comparison import records
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\v\u00a0\x1c..,,'!1aZΣİ\u0301\U0001f600",
    "'s",
    "word",
    "<|endoftext|>",
]


def reference_pieces(rows, tokenizer_name: str, capacity: int):
    """Yield the expected ``doc_id, piece, start, length, ids`` by encoding each full text."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_ids), piece_ids.tobytes()


class SpyTokenizer:
    """Tokenizer wrapper that records the words sent through the full encoding pipeline."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.words = tokenizer, []

    def __getattr__(self, name: str):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, batch: list[str], **kwargs):
        self.words += " ".join(batch).split()
        return self.tokenizer.encode_batch_fast(batch, **kwargs)


def make_word_tokenizer(
    added: tuple[str, ...] = (), **overrides: dict | None
) -> Tokenizer:
    """Build the packing job's tokenizer with optional added tokens and pipeline overrides."""
    config = json.loads(
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER_FILE).read_text(encoding="utf-8")
    )
    tokenizer = Tokenizer.from_str(json.dumps(config | overrides))
    tokenizer.add_tokens(list(added))
    return tokenizer


def encode_full_texts(tokenizer: Tokenizer, batch: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in batch]


def count_excess_sequences(packed_rows: list[dict], capacity: int) -> int:
    """Validate offsets and capacity, then count the sequences in excess of the lower bound."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences) - math.ceil(
        sum(row["length"] for row in packed_rows) / capacity
    )


def test_sample_packs_optimally_with_correct_token_ids(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    plan_df = jobs.pack_documents(spark, sample_dir)
    pieces = reference_pieces(rows, jobs.PACKING_TOKENIZER_FILE, 4096)
    expected = [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    assert to_sorted_tuples(plan_df.drop("sequence_id", "offset")) == to_sorted_tuples(
        expected
    )
    assert count_excess_sequences(records(plan_df), 4096) == 0


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_full_text_encoding(spark, configure, name):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(1)
    rows = make_edge_case_documents() + [
        (n, "".join(rng.choices(FRAGMENTS, k=30))) for n in range(500)
    ]
    rows += [(0, "a " * num_words) for num_words in (98, 99, 100)]
    docs_df = with_conflicting_columns(documents(spark, rows).coalesce(1))
    pieces_df = packing.tokenize_and_split(
        docs_df, resolve_tokenizer_path(name), 1, 100
    )
    assert to_sorted_tuples(pieces_df) == to_sorted_tuples(
        reference_pieces(rows, name, 100)
    )


def test_alphabetic_words_bypass_full_tokenizer_pipeline():
    batch = ["Größe, CANCIÓN and été too.", "ΟΔΟΣ Привет isn't 4you"]
    spy = SpyTokenizer(make_word_tokenizer())
    encode = packing._build_encoder(spy)
    spy.words.clear()
    assert encode(pa.array(batch)).to_pylist() == encode_full_texts(
        make_word_tokenizer(), batch
    )
    assert spy.words == [",", ".", "isn't", "4you"]


def test_encoder_matches_full_text_encoding_across_unicode_scripts():
    rng = random.Random(3)
    characters = [chr(code_point) for code_point in range(0x2200)]
    batch = [f"{char} a{char} {char}a E{char}{char}" for char in characters]
    for start in range(0, len(characters), 64):
        batch += [
            "".join(rng.choices(characters[start : start + 256], k=4))
            for _ in range(100)
        ]
    encode = packing._build_encoder(make_word_tokenizer())
    assert encode(pa.array(batch)).to_pylist() == encode_full_texts(
        make_word_tokenizer(), batch
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"added": ("qzq",)},
        {"added": ("e\u0301qz",)},
        {"normalizer": None},
        {"normalizer": {"type": "NFC"}},
        {
            "normalizer": {
                "type": "Replace",
                "pattern": {"String": "ph"},
                "content": "f",
            }
        },
        {"pre_tokenizer": None},
        {"pre_tokenizer": {"type": "Whitespace"}},
    ],
)
def test_added_tokens_and_pipeline_overrides_apply_to_alphabetic_words(changes):
    batch = ["A Graph of photos, aqzqa éqzé.", "", "Größe"]
    encode = packing._build_encoder(make_word_tokenizer(**changes))
    assert encode(pa.array(batch)).to_pylist() == encode_full_texts(
        make_word_tokenizer(**changes), batch
    )


def test_full_word_cache_retains_entries_and_computes_misses(monkeypatch):
    monkeypatch.setattr(texts, "_REMEMBERED_WORDS", 3)
    cache_misses = []

    def upper(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()], pa.string())

    cached_upper = texts.memoize_per_word(upper)
    for letters in ("aba", "", "cbca", "dadc", "ab", "edb"):
        assert cached_upper(pa.array(letters, pa.string())).to_pylist() == list(
            letters.upper()
        )
    assert cache_misses == list("abcded")


def test_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = documents(spark, make_edge_case_documents()).coalesce(1)
    pieces_df = packing.tokenize_and_split(
        docs_df, resolve_tokenizer_path(jobs.PACKING_TOKENIZER_FILE), 1, 512
    )
    packed_df = packing.pack_pieces(pieces_df, 512)
    sequences = {
        row["sequence_id"]: row
        for row in records(packing.assemble_sequences(packed_df))
    }
    for row in records(packed_df):
        sequence = sequences[row["sequence_id"]]
        assert sequence["ids"][4 * row["offset"] :].startswith(row["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(row["offset"])]
            == row["doc_id"]
        )


def test_grouping_spreads_duplicate_rows_and_adds_at_most_one_sequence_per_group(spark):
    length = when(col("id") % 3 == 0, 37).otherwise(col("id") * 7919 % 100 + 1)
    pieces_df = spark.range(3000).select(
        length.alias("length"), lit("old").alias("offset")
    )
    packed_rows = records(packing.pack_pieces(pieces_df, 128, group_pieces=500))
    single_group_excess = count_excess_sequences(
        records(packing.pack_pieces(pieces_df, 128)), 128
    )
    assert (
        len(packed_rows) == 3000
        and count_excess_sequences(packed_rows, 128) <= single_group_excess + 6
    )
    assert {
        row["sequence_id"] % 6 for row in packed_rows if row["length"] == 37
    } == set(range(6))


def test_empty_input_returns_no_rows(spark):
    assert jobs.build_packing_plan(documents(spark, [])).collect() == []


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_length(length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        best_fit_decreasing([5, length], 10)


def test_swaps_reduce_best_fit_bin_count():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3] * 60, 10)
    assert (len(initial_bins), len(improve_by_swaps(initial_bins, 10))) == (140, 120)


def test_swap_search_stops_at_lower_bound_or_local_optimum():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randint(15, 60) for _ in range(rng.randrange(40))]
        initial_bins = best_fit_decreasing(lengths, 100)
        bins = improve_by_swaps(initial_bins, 100)
        assert sorted(sum(bins, [])) == sorted(lengths) and len(bins) <= len(
            initial_bins
        )
        assert all(0 < sum(pieces) <= 100 for pieces in bins)
        for target, source in (
            permutations(bins, 2) if len(bins) * 100 - sum(lengths) >= 100 else ()
        ):
            gains = [
                sum(incoming) - sum(outgoing)
                for num_outgoing, num_incoming in ((0, 1), (1, 1), (2, 1), (1, 2))
                for outgoing in combinations(target, num_outgoing)
                for incoming in combinations(source, num_incoming)
            ]
            assert sum(target) <= sum(source) or not any(
                0 < g <= 100 - sum(target) for g in gains
            )
