"""Tests for content-defined chunking (against a byte-by-byte gear hash) and containment scores."""

import random
from itertools import pairwise
from statistics import pstdev

import pytest
from pyspark.sql.functions import lit

from offerloom.llm.fingerprints import (
    GEAR_TABLE,
    ChunkingSettings,
    containment,
    fingerprint,
    with_fingerprints,
)
from offerloom.operators.reshaping import literal_rows
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def reference_chunks(
    text: str, sizes: ChunkingSettings = ChunkingSettings()
) -> list[bytes]:
    chunks, gear_hash = [b""], 0
    for byte in text.encode():
        gear_hash = (2 * gear_hash + int(GEAR_TABLE[byte])) % 2**32
        chunks[-1] += bytes([byte])
        size = len(chunks[-1])
        mask_bits = (
            sizes.normal.bit_length()
            - 1
            + sizes.level * (1 if size < sizes.normal else -1)
        )
        if size == sizes.largest or (
            size >= sizes.smallest and gear_hash >> 32 - mask_bits == 0
        ):
            chunks.append(b"")
    return [chunk for chunk in chunks if chunk]


def compute_containment(spark, pairs) -> list[float]:
    df = literal_rows(
        spark, [dict(zip("ab", pair)) for pair in pairs], dict.fromkeys("ab", "string")
    )
    return [
        score
        for (score,) in df.select(
            containment(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]


@pytest.mark.parametrize(
    "sizes",
    [ChunkingSettings(), ChunkingSettings(1, 4, 6, 2), ChunkingSettings(8, 8, 8, 0)],
)
def test_chunk_boundaries_match_reference_rolling_hash(sizes):
    rng = random.Random(1)
    for text in [
        "",
        "a" * 999,
        *(generate_text(rng, n_words) for n_words in range(150)),
    ]:
        lengths = [
            end - start for start, end in pairwise([0, *sizes.ends(text.encode())])
        ]
        assert lengths == [len(chunk) for chunk in reference_chunks(text, sizes)]


def test_normalization_reduces_chunk_size_variance():
    data = generate_text(random.Random(2), 20_000).encode()
    boundaries = [
        ChunkingSettings(16, 64, 4096, level).ends(data) for level in (0, 1, 2)
    ]
    stddevs = [
        pstdev(end - start for start, end in pairwise(ends)) for ends in boundaries
    ]
    assert stddevs[0] > 1.4 * stddevs[1] > 1.4**2 * stddevs[2]


def test_containment_is_length_weighted_and_shift_resistant(spark):
    rng = random.Random(3)
    text = generate_text(rng, 1500)
    other = generate_text(rng, 1500)
    pairs = [
        (text, f"x{text}"),
        (text, other + text),
        (other + text, text),
        (text, other),
    ]
    chunk_sets = [[set(reference_chunks(doc)) for doc in pair] for pair in pairs]
    actual = compute_containment(spark, pairs)
    assert actual == [sum(map(len, a & b)) / sum(map(len, a)) for a, b in chunk_sets]
    assert actual == pytest.approx([1, 1, 0.5, 0], abs=0.05)


def test_empty_text_is_contained_only_in_empty_text(spark):
    assert compute_containment(
        spark, [("", None), ("", "a"), ("a", ""), ("a", "a")]
    ) == [1, 0, 0, 1]


def test_handles_edge_case_documents(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    result_df = with_fingerprints(docs_df.withColumn("fingerprint", lit(1)))
    assert result_df.columns == [*docs_df.columns, "fingerprint"]
    expected = [
        (doc_id, ChunkingSettings().fingerprint(text or ""))
        for doc_id, text in make_edge_case_documents()
    ]
    assert to_sorted_tuples(
        result_df.select("doc_id", "fingerprint")
    ) == to_sorted_tuples(expected)
    assert with_fingerprints(documents(spark, [])).collect() == []


@pytest.mark.parametrize("sizes", [(0, 64, 256), (16, 48, 256), (16, 64, 70_000)])
def test_rejects_invalid_chunk_sizes(sizes):
    with pytest.raises(ValueError, match="must"):
        ChunkingSettings(*sizes)
