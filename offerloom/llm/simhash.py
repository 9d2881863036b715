"""Near-duplicate detection using SimHash fingerprints joined on the anchors of a covering code.

Anchors are the 64-bit words whose set-bit positions XOR to zero: a Hamming code with covering
radius 1. That XOR, the syndrome, identifies the bit to flip to reach a word's home anchor. If two
fingerprints are within Hamming distance ``d``, each is within ``1 + d`` of the other's home
anchor. Each fingerprint is therefore replicated to the anchors within ``1 + d`` and compared with
the fingerprints assigned to them (Afrati et al., 2012). No matching pair is missed.

At most 64 distinct fingerprints share a home anchor, regardless of corpus size or the number of
near duplicates. The join therefore has no hot keys and scales linearly with the document count.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from offerloom.llm.components import connected_components
from offerloom.llm.texts import map_texts
from offerloom.operators.keyed import lookup_join
from offerloom.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_FINGERPRINT_BITS = 64
_COVERING_RADIUS = 1
# At this radius, the broadcast table of bit-flip masks has 679,121 rows.
_MAX_SEARCH_RADIUS = 4
_REPLICAS_PER_TASK = 4_000_000
# Past this cap, tasks get larger. That is safe because replicas stream against a small build side.
_MAX_TASKS = 50_000


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """Return the hash of every shingle in a text. See ``simhash`` for the shingling rules."""
    words = text.encode().lower().split()
    shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a full text as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, counting duplicates. A text shorter than
    ``shingle_words`` words is a single shingle; a null, empty or blank text has fingerprint 0.
    """

    def compute_fingerprint(doc_text: str) -> int:
        hashes = shingle_hashes(doc_text, shingle_words)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    return map_texts(text, pa.int64(), compute_fingerprint)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    meet_in_middle: bool = False,
) -> DataFrame:
    """Return all fingerprint pairs (``low, high``) with Hamming distance 1 to ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint`` and is scanned several times. With
    ``meet_in_middle``, both sides of the join are replicated, each to the covering radius plus
    half the distance (Afrati et al., 2014). This finds the same pairs with fewer replicas and
    supports distances up to 6 instead of 3, but compares a pair at several anchors.
    """
    spark = fingerprints.sparkSession
    build_distance = max_distance // 2 if meet_in_middle else 0
    radius = _COVERING_RADIUS + max_distance - build_distance
    if not _COVERING_RADIUS <= radius <= _MAX_SEARCH_RADIUS:
        raise ValueError("max_distance must be 0 to 3, or up to 6 with meet_halfway")
    num_replicas = (
        fingerprints.count()
        * sum(math.comb(_FINGERPRINT_BITS, n) for n in range(radius + 1))
        / _FINGERPRINT_BITS
    )
    num_partitions = min(math.ceil(num_replicas / _REPLICAS_PER_TASK), _MAX_TASKS)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)

    fingerprint = col("fingerprint")
    syndrome = col("syndrome")
    correction_mask = when(syndrome > 0, expr("shiftleft(1L, syndrome)")).otherwise(0)
    anchored_df = (
        fingerprints.select(fingerprint, _syndrome(fingerprint).alias("syndrome"))
        .withColumn("home", fingerprint.bitwiseXOR(correction_mask))
        .repartition(num_partitions, fingerprint)
    )
    probe_df = _replicate_to_anchors(anchored_df, radius)
    if build_distance:
        build_df = _replicate_to_anchors(anchored_df, _COVERING_RADIUS + build_distance)
    else:
        build_df = anchored_df.withColumnRenamed("home", "anchor")
        # Each pair would match at both home anchors, so keep only the smaller one.
        probe_df = probe_df.where("anchor <= home")

    probe_df = probe_df.select("anchor", fingerprint.alias("visitor")).repartition(
        num_partitions, "anchor"
    )
    build_df = build_df.select("anchor", fingerprint.alias("resident")).repartition(
        num_partitions, "anchor"
    )
    pair_cols = ("visitor", "resident")
    return (
        probe_df.join(build_df.hint("shuffle_hash"), "anchor")
        .where(expr("bit_count(visitor ^ resident)").between(1, max_distance))
        .select(least(*pair_cols).alias("low"), greatest(*pair_cols).alias("high"))
        .distinct()
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    meet_in_middle: bool = False,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a cluster of near duplicates.

    Returns ``doc_id, fingerprint, component_id``, where ``component_id`` is the smallest id in the
    row's connected component, including its own. Texts without words are clustered like any other,
    and duplicate rows are preserved. Rows with a null id are also clustered; ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = materialize(
        _cluster_fingerprints(fingerprints, max_distance, meet_in_middle)
    )
    component_ids = clusters.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    components = lookup_join(clusters.drop("first"), component_ids, ["root"])
    joined_df = lookup_join(fingerprints, components, ["fingerprint"])
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    meet_in_middle: bool = False,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the one row with the smallest ``doc_id`` in each cluster.

    All columns are preserved. Null ids sort last, and ties are broken by content hash.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, meet_in_middle
    )
    key_col, rank_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "place"))
    canonical_keys = clusters.groupBy("root").agg(
        F.min("first")["row_key"].alias(key_col)
    )
    content_hash = xxhash64(to_json(struct(docs["*"])))
    return (
        docs.withColumn(key_col, _row_key())
        .withColumn(
            rank_col,
            row_number().over(Window.partitionBy(key_col).orderBy(content_hash)),
        )
        .where(col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _row_key() -> Column:
    return concat_ws(":", "doc_id", xxhash64("text"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return materialize(docs.select("doc_id", _row_key().alias("row_key"), fingerprint))


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, meet_in_middle: bool
) -> DataFrame:
    """Return one row per ``fingerprint`` with its ``first`` document and component ``root``."""
    ordering = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first_docs = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(ordering).alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_pairs(first_docs, max_distance, meet_in_middle)
    )
    joined_df = first_docs.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def _syndrome(fingerprint: Column) -> Column:
    """Compute the XOR of the set-bit positions using six parity checks."""
    syndrome = lit(0)
    for parity_bit in range(6):
        mask = _as_bigints(
            [sum(1 << pos for pos in range(_FINGERPRINT_BITS) if pos >> parity_bit & 1)]
        ).item()
        syndrome += bit_count(fingerprint.bitwiseAND(mask)) % 2 * 2**parity_bit
    return syndrome


def _replicate_to_anchors(df: DataFrame, radius: int) -> DataFrame:
    """Replicate rows to each ``anchor`` within ``radius`` bits, via flips that zero the syndrome."""
    bit_combinations = [
        bits
        for n in range(radius + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), n)
    ]
    flip_masks = pa.table(
        {
            "syndrome": pa.array(
                [reduce(xor, bits, 0) for bits in bit_combinations], pa.int32()
            ),
            "flips": _as_bigints(
                [sum(1 << pos for pos in bits) for bits in bit_combinations]
            ),
        }
    )
    joined_df = df.join(
        broadcast(df.sparkSession.createDataFrame(flip_masks)), "syndrome"
    )
    return joined_df.withColumn("anchor", expr("fingerprint ^ flips"))


def _as_bigints(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)
