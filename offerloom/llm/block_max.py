"""Block-max inverted index that stores each term's maximum weight per block of entries.

Blocks are ranges of entry ids shared by all terms. Summing the block maxima of a query's terms
gives an upper bound on every score in the block, so whole blocks can be pruned while results stay
exact (Ding and Suel, 2011; Dimopoulos et al., 2013).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from operator import attrgetter

import numpy as np

from offerloom.llm.texts import concatenated_ranges, counts_to_offsets, split_by_weight

# Bounds and scores are summed in different orders; this stops rounding error from pruning a match.
_SCORE_TOLERANCE = 1e-9
_BOUNDS_AT_ONCE = 1 << 20
_EXHAUSTED = 1 << 62


class BlockMaxIndex:
    """Inverted index of positive weights, keyed by zero-based term and entry ids."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int,
    ) -> None:
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self._entries = entries[order]
        self._weights = weights[order]
        blocks = self._entries // block_size
        self._block_entries = block_size
        self._n_blocks = int(blocks.max(initial=0)) + 1
        # A run is the slice of a term's postings list that falls within one block.
        run_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._run_start = run_starts
        self._run_size = np.diff(run_starts, append=len(terms))
        self._run_block = blocks[run_starts]
        self._run_max = np.maximum.reduceat(self._weights, run_starts)
        self._term_runs = np.bincount(terms[run_starts], minlength=n_terms)
        self._term_first_run = counts_to_offsets(self._term_runs)[:-1]

    @property
    def nbytes(self) -> int:
        """Memory used by the index arrays, in bytes."""
        return sum(
            value.nbytes
            for value in vars(self).values()
            if isinstance(value, np.ndarray)
        )

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` entries by positive dot product, along with their scores.

        Ties are broken by lowest entry id. Blocks are scored in batches of increasing size, highest
        upper bound first, until no remaining bound reaches the k-th score.
        """
        runs = self._runs(terms)
        query_weights = np.repeat(weights, self._term_runs[terms])
        blocks = self._run_block[runs]
        bounds = np.bincount(blocks, query_weights * self._run_max[runs])
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds)]
        top_entries = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = k
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            slots = np.full(len(bounds), -1)
            slots[batch] = np.arange(len(batch))
            in_batch = slots[blocks] >= 0
            scores = self._block_sums(
                runs[in_batch], query_weights[in_batch], slots[blocks[in_batch]]
            )
            min_score = (
                top_scores[-1] - _SCORE_TOLERANCE if len(top_entries) == k else 0.0
            )
            candidates = np.flatnonzero(scores > max(min_score, 0.0))
            slot, offset = np.divmod(candidates, self._block_entries)
            top_entries = np.append(
                top_entries, batch[slot] * self._block_entries + offset
            )
            top_scores = np.append(top_scores, scores[candidates].round(12))
            order = np.lexsort((top_entries, -top_scores))[:k]
            top_entries = top_entries[order]
            top_scores = top_scores[order]
            if len(top_entries) == k:
                pending = pending[bounds[pending] >= top_scores[-1] - _SCORE_TOLERANCE]
        return top_entries, top_scores

    def above(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` for each weight sum that reaches a positive threshold.

        Query ``i`` is ``terms[offsets[i]:offsets[i + 1]]``, and its terms must be distinct. Block
        upper bounds are computed in batches of queries, then block-max WAND scans unpruned blocks.
        """
        threshold -= _SCORE_TOLERANCE
        query_costs = (
            np.diff(counts_to_offsets(self._term_runs[terms])[offsets]) + self._n_blocks
        )
        for start, end in split_by_weight(query_costs, _BOUNDS_AT_ONCE):
            batch_terms = terms[offsets[start] : offsets[end]]
            runs = self._runs(batch_terms)
            queries = np.repeat(
                np.arange(end - start), query_costs[start:end] - self._n_blocks
            )
            flat_idx = queries * self._n_blocks + self._run_block[runs]
            candidates = np.flatnonzero(
                np.bincount(flat_idx, self._run_max[runs])[flat_idx] >= threshold
            )
            for group in np.split(
                candidates, np.flatnonzero(np.diff(queries[candidates])) + 1
            ):
                for entry, score in self._wand(self._cursors(runs[group]), threshold):
                    yield start + int(queries[group[0]]), entry, score

    def _runs(self, terms: np.ndarray) -> np.ndarray:
        return concatenated_ranges(self._term_first_run[terms], self._term_runs[terms])

    def _block_sums(
        self, runs: np.ndarray, query_weights: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Compute dot products for the entries of the selected blocks, flattened in slot order."""
        sizes = self._run_size[runs]
        postings = concatenated_ranges(self._run_start[runs], sizes)
        flat_idx = np.repeat(slots * self._block_entries, sizes)
        flat_idx += self._entries[postings] % self._block_entries
        return np.bincount(
            flat_idx, np.repeat(query_weights, sizes) * self._weights[postings]
        )

    def _cursors(self, runs: np.ndarray) -> list[_PostingsCursor]:
        """Build one postings cursor per term, restricted to the given runs."""
        sizes = self._run_size[runs]
        postings = concatenated_ranges(self._run_start[runs], sizes)
        entries = self._entries[postings].tolist()
        weights = self._weights[postings].tolist()
        maxima = np.repeat(self._run_max[runs], sizes).tolist()
        terms = np.searchsorted(self._term_first_run, runs, "right")
        offsets = counts_to_offsets(sizes)[
            np.flatnonzero(np.diff(terms, prepend=-1, append=-1))
        ].tolist()
        return [
            _PostingsCursor(entries[a:b], weights[a:b], maxima[a:b])
            for a, b in zip(offsets, offsets[1:])
        ]

    def _wand(
        self, cursors: list[_PostingsCursor], threshold: float
    ) -> Iterator[tuple[int, float]]:
        while (pivot := _find_pivot(cursors, threshold)) != _EXHAUSTED:
            active = [cursor for cursor in cursors if cursor.entry <= pivot]
            next_entry = (
                cursors[len(active)].entry if len(active) < len(cursors) else _EXHAUSTED
            )
            block_end = (pivot // self._block_entries + 1) * self._block_entries
            for cursor in active:
                cursor.seek(pivot)
            if sum(c.block_max for c in active if c.entry < block_end) < threshold:
                seek_target = min(block_end, next_entry)
            else:
                score = sum(c.weight for c in active if c.entry == pivot)
                if score >= threshold:
                    yield pivot, score
                seek_target = pivot + 1
            for cursor in active:
                cursor.seek(seek_target)


class _PostingsCursor:
    """Forward-only cursor over one term's postings list."""

    def __init__(
        self, entries: list[int], weights: list[float], maxima: list[float]
    ) -> None:
        self._entries = [*entries, _EXHAUSTED]
        self._weights = weights
        self._maxima = maxima
        self._at = 0
        self.entry = entries[0]
        self.term_max = max(maxima)

    @property
    def weight(self) -> float:
        return self._weights[self._at]

    @property
    def block_max(self) -> float:
        return self._maxima[self._at]

    def seek(self, entry: int) -> None:
        self._at = bisect_left(self._entries, entry, self._at)
        self.entry = self._entries[self._at]


def _find_pivot(cursors: list[_PostingsCursor], threshold: float) -> int:
    """Sort cursors in place and return the first entry whose upper bound reaches the threshold."""
    cursors.sort(key=attrgetter("entry"))
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.term_max
        if upper_bound >= threshold:
            return cursor.entry
    return _EXHAUSTED
