"""Helpers for applying Python functions to a text column in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 4 * 1024 * 1024
_REMEMBERED_WORDS = 1_000_000
_WORD_CACHE_BYTES = 64 * 1024 * 1024

ArrayFunction = Callable[[pa.Array], pa.Array]


class Words(NamedTuple):
    """Flattened words of a batch of texts: text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.diff(counts_to_offsets(word_values)[self.offsets])


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_slices(
    text: Column | str, return_type: pa.DataType, init_task: Callable[[], ArrayFunction]
) -> Column:
    """Map each full text to one value using a batch function that ``init_task`` builds per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or init_task()
            yield from map(func, iter_slices(batch))

    def process_and_release(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from process_batches(batches)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return arrow_udf(process_and_release, from_arrow_type(return_type))(
        sanitize_text(text)
    )


def map_texts(
    text: Column | str, return_type: pa.DataType, func: Callable[[str], object]
) -> Column:
    """Apply ``func`` to each full text, for work that does not benefit from vectorization."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (func(scalar.as_py()) for scalar in texts), return_type, size=len(texts)
        )

    return arrow_udf(process_batch, from_arrow_type(return_type))(sanitize_text(text))


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy()
    for start, end in split_by_weight(sizes, SLICE_BYTES):
        yield texts[start:end]


def split_by_weight(weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split ``weights`` into index ranges, each totaling under ``limit`` excluding its last item."""
    bucket_ids = counts_to_offsets(weights)[:-1] // limit
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(weights)]))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
    return Words(
        word_lists.values.filter(non_empty),
        counts_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def tokenize_for_search(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters, digits and combining marks."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " "
    )
    return split_on_whitespace(normalized)


def memoize_per_word(func: ArrayFunction) -> ArrayFunction:
    """Wrap ``func`` with a size-bounded cache so that it only processes uncached words."""
    cached_words = pa.array([], pa.string())
    cached_results = func(cached_words)

    def look_up(words: pa.Array) -> pa.Array:
        nonlocal cached_words, cached_results
        encoded = words.cast(pa.string()).dictionary_encode()
        # Look up cached words in the batch dictionary to avoid building a hash table of the cache.
        positions = (
            pc.index_in(cached_words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        result_indices = np.full(len(encoded.dictionary), -1)
        result_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = encoded.dictionary.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(cached_words) + np.arange(
            len(new_words)
        )
        all_results = pa.concat_arrays([cached_results, func(new_words)])
        batch_results = all_results.take(result_indices).take(encoded.indices)
        if (
            len(cached_words) < _REMEMBERED_WORDS
            and cached_words.nbytes + cached_results.nbytes < _WORD_CACHE_BYTES
        ):
            cached_words, cached_results = (
                pa.concat_arrays([cached_words, new_words]),
                all_results,
            )
        return batch_results

    return look_up
