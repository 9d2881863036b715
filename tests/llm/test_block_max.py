"""Tests that block-max pruning returns the same results as dense matrix products."""

import numpy as np
import pytest

from offerloom.llm import block_max
from offerloom.llm.block_max import BlockMaxIndex
from offerloom.llm.texts import counts_to_offsets


def make_sparse_matrix(rng, n_rows: int, n_terms: int = 40) -> np.ndarray:
    """Generate weights in steps of 1/8 so ties are frequent; terms range from common to unused."""
    mask = rng.random((n_rows, n_terms)) < np.linspace(0.6, -0.05, n_terms)
    return mask * rng.integers(1, 9, (n_rows, n_terms)) / 8


def build_index(matrix: np.ndarray, block_entries: int) -> BlockMaxIndex:
    entries, terms = np.nonzero(matrix)
    return BlockMaxIndex(
        terms, entries, matrix[entries, terms], matrix.shape[1], block_entries
    )


@pytest.mark.parametrize(
    ("entries", "block_entries"), [(0, 4), (3, 4), (500, 1), (500, 7)]
)
def test_top_k_is_exact_and_breaks_ties_by_lowest_id(entries, block_entries):
    rng = np.random.default_rng(1)
    matrix = make_sparse_matrix(rng, entries)
    index = build_index(matrix, block_entries)
    for i, query in enumerate(
        make_sparse_matrix(rng, 150) * (rng.random((150, 40)) < 0.3)
    ):
        products, k = matrix @ query, i % 9 + 1
        expected = [
            n for n in np.argsort(-products, kind="stable")[:k] if products[n] > 0
        ]
        top_ids, scores = index.top(np.flatnonzero(query), query[query > 0], k)
        assert (
            top_ids.tolist() == expected
            and scores.tolist() == products[expected].tolist()
        )


@pytest.mark.parametrize(("entries", "block_entries"), [(0, 4), (120, 1), (120, 8)])
@pytest.mark.parametrize("threshold", [0.125, 3.5, 6.0])
def test_wand_finds_all_entries_at_or_above_threshold(
    monkeypatch, entries, block_entries, threshold
):
    monkeypatch.setattr(block_max, "_BOUNDS_AT_ONCE", 2000)
    rng = np.random.default_rng(2)
    matrix = make_sparse_matrix(rng, entries)
    queries = make_sparse_matrix(rng, 60) > 0
    queries[[0, 30, 59]] = False
    scores = queries @ matrix.T
    expected = [
        (q, entry, scores[q, entry])
        for q, entry in zip(*np.nonzero(scores >= threshold))
    ]
    csr_queries = np.nonzero(queries)[1], counts_to_offsets(queries.sum(1))
    assert (
        list(build_index(matrix, block_entries).above(*csr_queries, threshold))
        == expected
    )


def test_top_k_skips_non_competitive_blocks(monkeypatch):
    index = build_index(np.linspace(1, 2, 4000)[:, None], 10)
    scored = []
    original = index._block_sums
    monkeypatch.setattr(
        index, "_block_sums", lambda *args: scored.extend(args[0]) or original(*args)
    )
    assert index.top(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        3999,
        3998,
        3997,
    ]
    assert len(scored) == 3
