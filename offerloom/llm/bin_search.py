"""Bin packing for one bounded group of lengths, using best fit and swap-based local search.

Best-fit decreasing builds the initial packing. Underfull bins are then processed fullest first,
each swapping pieces with emptier bins as long as its load increases. Every swap increases the sum
of squared loads, which concentrates the free space in fewer bins until those bins are empty.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations_with_replacement

Bin = list[int]

# (outgoing, incoming) piece counts: a move, a one-for-one swap, and two-for-one in both directions.
_SWAP_SIZES = ((0, 1), (1, 1), (2, 1), (1, 2))


class _BinsBySize:
    """Index of bin ids by size, with a bitmask for finding the nearest size that has a bin."""

    def __init__(self) -> None:
        self._bins: dict[int, dict[int, None]] = defaultdict(dict)
        self._sizes = 0

    def add(self, size: int, bin_id: int) -> None:
        if not self._bins[size]:
            self._sizes |= 1 << size
        self._bins[size][bin_id] = None

    def remove(self, size: int, bin_id: int) -> None:
        del self._bins[size][bin_id]
        if not self._bins[size]:
            self._sizes ^= 1 << size

    def latest(self, size: int) -> int:
        return next(reversed(self._bins[size]))

    def largest_up_to(self, size: int) -> int:
        return (self._sizes & ((2 << size) - 1)).bit_length() - 1

    def smallest_from(self, size: int) -> int | None:
        mask = self._sizes >> size
        return size + (mask & -mask).bit_length() - 1 if mask else None


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin with enough free space."""
    bins: list[Bin] = []
    bins_by_free_space = _BinsBySize()
    for length in sorted(lengths, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece must have 1 to {capacity} tokens, not {length}")
        free_space = bins_by_free_space.smallest_from(length)
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = bins_by_free_space.latest(free_space)
            bins_by_free_space.remove(free_space, bin_id)
        bins[bin_id].append(length)
        bins_by_free_space.add(free_space - length, bin_id)
    return bins


def improve_by_swaps(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Swap pieces until no improving swap remains or the bin count reaches its lower bound."""
    bins = [list(pieces) for pieces in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins:
        if not _SwapPass(
            [pieces for pieces in bins if sum(pieces) < capacity], capacity
        ).run():
            break
        bins = [pieces for pieces in bins if pieces]
    return bins


class _SwapPass:
    """A single local search pass that modifies the given bins in place."""

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self._bins = sorted(bins, key=sum, reverse=True)
        self._capacity = capacity
        # Swap candidates from unprocessed bins, keyed by piece count.
        self._offers = {1: _BinsBySize(), 2: _BinsBySize()}
        self._waiting: list[tuple[int, int]] = []
        for bin_id in range(len(self._bins)):
            self._enlist(bin_id)

    def run(self) -> bool:
        """Process each bin, fullest first, and return whether any swap was made."""
        swapped = False
        while self._waiting:
            negative_load, bin_id = heapq.heappop(self._waiting)
            if -negative_load == sum(self._bins[bin_id]):
                self._withdraw(bin_id)
                while self._trade(self._bins[bin_id]):
                    swapped = True
        return swapped

    def _trade(self, target: Bin) -> bool:
        """Apply the swap that adds the most load to ``target``; return whether one was found."""
        free_space = self._capacity - sum(target)
        best_gain, best_swap = 0, None
        for out_count, in_count in _SWAP_SIZES if free_space else ():
            for out_size, out_pieces in _combinations_by_size(
                target, out_count
            ).items():
                in_size = self._offers[in_count].largest_up_to(out_size + free_space)
                if in_size - out_size > best_gain:
                    best_gain = in_size - out_size
                    best_swap = (out_pieces, in_count, in_size)
        if best_swap is None:
            return False
        out_pieces, in_count, in_size = best_swap
        source_id = self._offers[in_count].latest(in_size)
        source = self._bins[source_id]
        self._withdraw(source_id)
        _move_pieces(_combinations_by_size(source, in_count)[in_size], source, target)
        _move_pieces(out_pieces, target, source)
        self._enlist(source_id)
        return True

    def _enlist(self, bin_id: int) -> None:
        if self._bins[bin_id]:
            heapq.heappush(self._waiting, (-sum(self._bins[bin_id]), bin_id))
        for count, candidates in self._offers.items():
            for size in _combinations_by_size(self._bins[bin_id], count):
                candidates.add(size, bin_id)

    def _withdraw(self, bin_id: int) -> None:
        for count, candidates in self._offers.items():
            for size in _combinations_by_size(self._bins[bin_id], count):
                candidates.remove(size, bin_id)


def _combinations_by_size(pieces: Bin, count: int) -> dict[int, tuple[int, ...]]:
    """Map each possible total size of ``count`` pieces (at most two) to one such combination."""
    piece_counts = Counter(pieces)
    return {
        sum(combination): combination
        for combination in combinations_with_replacement(piece_counts, count)
        if count < 2
        or combination[0] != combination[1]
        or piece_counts[combination[0]] > 1
    }


def _move_pieces(pieces: Iterable[int], source: Bin, target: Bin) -> None:
    for piece in pieces:
        source.remove(piece)
        target.append(piece)
