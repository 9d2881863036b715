"""Document fingerprinting and containment scoring using content-defined chunking.

A rolling gear hash over the UTF-8 bytes places a chunk boundary where its top bits are zero.
Chunking is normalised (Xia et al., 2016): more bits must be zero before the target size and fewer
after it, which narrows the size distribution. Because boundaries depend on content, an insertion
changes only nearby chunks. A fingerprint is the set of a text's chunks, each encoded as a digest
and a length.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    coalesce,
    conv,
    lit,
    regexp_extract_all,
    size,
    substring,
    try_divide,
)

from offerloom.functions.evaluation import evaluate_once
from offerloom.llm.texts import map_texts

# A deterministic pseudorandom number for each byte value.
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32
)

_HASH_BITS = 32
_LENGTH_MASK = np.uint64(0xFFFF)


@dataclass(frozen=True)
class ChunkingSettings:
    """Minimum, target and maximum chunk sizes in bytes.

    The target, ``normal``, must be a power of two. ``level`` is the normalisation level in bits.
    """

    smallest: int = 16
    normal: int = 64
    largest: int = 256
    level: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.smallest <= self.normal <= self.largest <= _LENGTH_MASK:
            raise ValueError("chunk sizes must ascend and lie between 1 and 65535")
        if (
            self.normal.bit_count() != 1
            or not 0 <= self.level < self.normal.bit_length()
        ):
            raise ValueError("normal must be a power of two, and at least 2 ** level")

    def ends(self, data: bytes) -> list[int]:
        """Return the exclusive end offset of each chunk of ``data``."""
        hashes = _gear_hashes(data)
        unmasked_bits = _HASH_BITS - (self.normal.bit_length() - 1)
        strict_cuts, loose_cuts = (
            [*(np.flatnonzero(hashes < 1 << bits) + 1).tolist(), len(data)]
            for bits in (unmasked_bits - self.level, unmasked_bits + self.level)
        )
        ends, start = [], 0
        while start < len(data):
            end = strict_cuts[
                bisect_left(strict_cuts, start + self.smallest, 0, len(strict_cuts) - 1)
            ]
            if end >= start + self.normal:
                end = loose_cuts[bisect_left(loose_cuts, start + self.normal)]
            start = min(end, start + self.largest)
            ends.append(start)
        return ends

    def fingerprint(self, text: str) -> str:
        """Encode the distinct chunks as sorted hex entries: 12 digits of digest and 4 of length."""
        data = text.encode()
        ends = self.ends(data)
        chunks = {data[start:end] for start, end in zip([0, *ends], ends)}
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
        )
        lengths = np.fromiter(map(len, chunks), np.uint64, len(chunks))
        return np.sort(digests & ~_LENGTH_MASK | lengths).astype(">u8").tobytes().hex()


def fingerprint(
    text: Column | str, chunking: ChunkingSettings = ChunkingSettings()
) -> Column:
    """Compute the fingerprint of each text. Null or empty text gives an empty string."""
    return map_texts(text, pa.string(), chunking.fingerprint)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the length-weighted fraction of the ``query`` fingerprint's chunks in ``reference``.

    Null fingerprints are treated as empty. An empty ``query`` scores 1 if ``reference`` is also
    empty, and 0 otherwise.
    """

    def parse_chunks(fingerprint_col: Column | str) -> Column:
        return regexp_extract_all(coalesce(fingerprint_col, lit("")), lit(".{16}"), 0)

    def add_length(acc: Column, chunk: Column) -> Column:
        return acc + conv(substring(chunk, 13, 4), 16, 10).cast("int")

    def compute_ratio(chunk_arrays: Column) -> Column:
        query_chunks = chunk_arrays[0]
        ref_chunks = chunk_arrays[1]
        shared_bytes = aggregate(
            array_intersect(query_chunks, ref_chunks), lit(0), add_length
        )
        fallback = (size(ref_chunks) == 0).cast("double")
        return coalesce(
            try_divide(shared_bytes, aggregate(query_chunks, lit(0), add_length)),
            fallback,
        )

    return evaluate_once(
        array(parse_chunks(query), parse_chunks(reference)), compute_ratio
    )


def with_fingerprints(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Add a ``fingerprint`` column to ``docs``, computed from ``text``.

    Identical texts have identical fingerprints. An existing ``fingerprint`` column is replaced,
    duplicate rows are preserved, and empty input gives empty output. Requires no shuffle.
    """
    return docs.withColumn("fingerprint", fingerprint("text", chunking))


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute the rolling hash ``h = 2 * h + GEAR_TABLE[byte]`` at each byte.

    Vectorised by doubling the window five times, which covers all 32 bytes that affect the hash.
    """
    hashes = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << width
    return hashes
