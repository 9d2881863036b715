"""Pack documents into as few training sequences as possible, splitting only oversized documents.

``tokenize_and_split`` tokenizes documents into pieces, ``pack_pieces`` assigns each piece a
sequence and offset, and ``assemble_sequences`` concatenates the token ids. Pieces are randomly
partitioned into groups of bounded size, so each group follows the corpus's length distribution.
Groups are packed independently by ``bin_search``, which wastes about half a sequence per group.
"""

from __future__ import annotations

import json
import math
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from offerloom.llm.bin_search import best_fit_decreasing, improve_by_swaps
from offerloom.llm.texts import (
    ArrayFunction,
    Words,
    map_slices,
    counts_to_offsets,
    memoize_per_word,
    split_on_whitespace,
)
from offerloom.session import materialize

MAX_SEQUENCE_LENGTH = 4096
PIECES_PER_GROUP = 16_384

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
_WHITESPACE_PROBE_TEXT = " It's 42,  more,or\tless.\r\n\n(Ünïcode) - too "
# No two letters below the Hangul Jamo block compose into a single code point.
_FIRST_JAMO = 0x1100
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer steps that never split a run of these letters and map each letter independently.
_PER_CHAR_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_token_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, with ``ids`` encoded as little-endian uint32.
    ``eos_token_id`` is appended to each document before splitting, so a null or empty text yields
    one piece containing only that token. Rows with null or duplicate ids are processed like any
    other. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    eos_bytes = np.array([eos_token_id], _TOKEN_ID_DTYPE).tobytes()
    piece_bytes = capacity * _TOKEN_ID_DTYPE.itemsize

    def split_into_pieces(ids: pa.ListScalar) -> list[bytes]:
        data = (
            ids.values.to_numpy().astype(_TOKEN_ID_DTYPE, copy=False).tobytes()
            + eos_bytes
        )
        return [
            data[start : start + piece_bytes]
            for start in range(0, len(data), piece_bytes)
        ]

    def init_task() -> ArrayFunction:
        encode = _build_encoder(Tokenizer.from_str(tokenizer_json))
        return lambda texts: pa.array(
            map(split_into_pieces, encode(texts)), pa.list_(pa.binary())
        )

    tokenized_df = docs.select(
        "doc_id", map_slices("text", pa.list_(pa.binary()), init_task).alias("cut")
    )
    return tokenized_df.select(
        "doc_id", posexplode_outer("cut").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Bin-pack pieces into sequences, adding ``sequence_id`` and ``offset`` columns.

    Pieces in a sequence are contiguous from offset 0. Existing columns with these two names are
    replaced and all others are preserved. Duplicate rows are packed separately. A ``length`` that
    is null or outside 1 to ``capacity`` raises an error. Each task holds about ``group_pieces``
    rows at a time, regardless of data skew.
    """
    pieces = pieces.drop("sequence_id", "offset")
    output_schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    # Checkpoint the row ids so that a retried task assigns its rows to the same groups.
    indexed_df = materialize(pieces.withColumn("offset", monotonically_increasing_id()))
    num_groups = max(1, math.ceil(indexed_df.count() / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), ("offset", "ascending")])
        bins = best_fit_decreasing(group["length"].fill_null(0).to_pylist(), capacity)
        bins = improve_by_swaps(bins, capacity)
        lengths = np.concatenate(bins)
        counts = np.array([len(bin_items) for bin_items in bins])
        global_offsets = counts_to_offsets(lengths)
        offsets = global_offsets[:-1] - np.repeat(
            global_offsets[counts_to_offsets(counts)[:-1]], counts
        )
        sequence_ids = np.repeat(np.arange(len(bins)) * num_groups, counts)
        sequence_ids += group["sequence_id"][0].as_py()
        length_order = np.argsort(lengths, kind="stable")
        packed = group.drop_columns(["sequence_id", "offset"])
        packed = packed.append_column(
            "sequence_id", pa.array(sequence_ids[length_order])
        )
        return packed.append_column("offset", pa.array(offsets[length_order]))

    bucketed_df = indexed_df.withColumn(
        "sequence_id", pmod(xxhash64("offset"), lit(num_groups))
    )
    return bucketed_df.groupBy("sequence_id").applyInArrow(pack_group, output_schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into ``sequence_id, ids, doc_ids, offsets`` rows."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_encoder(tokenizer: Tokenizer) -> ArrayFunction:
    """Build an encoder from texts to token id lists, caching per word if that gives the same ids."""
    # Each task has one core, so tokenizer threads would only add overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    probe_words = _words(pa.array([_WHITESPACE_PROBE_TEXT])).values.to_pylist()
    if encode_text(_WHITESPACE_PROBE_TEXT) != [
        token_id for word in probe_words for token_id in encode_text(word)
    ]:
        return lambda texts: pa.array(
            map(encode_text, texts.to_pylist()), _TOKEN_IDS_TYPE
        )

    # Words never contain a newline, so a newline token can delimit the words in a batch.
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])
    (separator_id,) = encode_text("\n")

    def encode_words(words: pa.Array) -> pa.Array:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        parts = [
            np.array(encode_text("\n".join(batch.to_pylist()) + "\n"), _TOKEN_ID_DTYPE)
            for batch in batches
        ]
        ids = np.concatenate([np.empty(0, _TOKEN_ID_DTYPE), *parts])
        ends = np.flatnonzero(ids == separator_id) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, ends), ids[ids != separator_id], _TOKEN_IDS_TYPE
        )

    encode_cached = memoize_per_word(_with_letter_fast_path(tokenizer, encode_words))

    def encode(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        ids_per_word = encode_cached(words.values)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    return encode


def _with_letter_fast_path(
    tokenizer: Tokenizer, encode_words: ArrayFunction
) -> ArrayFunction:
    """Wrap ``encode_words`` so that letter-only words go directly to the tokenizer's model.

    Normalization and pre-tokenization cost more than the merges, so they are precomputed per letter.
    """
    letter_mapping = _build_letter_mapping(tokenizer)
    if not letter_mapping:
        return encode_words
    letters_pattern = f"^[{''.join(map(chr, letter_mapping))}]+$"
    tokenize = tokenizer.model.tokenize

    def encode(words: pa.Array) -> pa.Array:
        is_alpha = pc.match_substring_regex(words, letters_pattern).to_numpy(
            zero_copy_only=False
        )
        alpha_words = words.filter(is_alpha).to_numpy(zero_copy_only=False)
        ids = (
            [token.id for token in tokenize(word.translate(letter_mapping))]
            for word in alpha_words
        )
        parts = [
            pa.array(ids, _TOKEN_IDS_TYPE, size=len(alpha_words)),
            encode_words(words.filter(~is_alpha)),
        ]
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_words) + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    return encode


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter's code point to its model input, or return ``{}`` if context could matter."""
    config = json.loads(tokenizer.to_str())
    if not all(
        _is_per_char_step(config[stage]) for stage in ("normalizer", "pre_tokenizer")
    ):
        return {}
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(normalize(token.content).isalpha() for token in added_tokens):
        return {}
    letters = filter(str.isalpha, map(chr, range(_FIRST_JAMO)))
    probes = {ord(letter): pre_tokenize(normalize(f"a{letter}a")) for letter in letters}
    return {
        code_point: parts[0][0][1:-1]
        for code_point, parts in probes.items()
        if len(parts) == 1
    }


def _is_per_char_step(step: dict | None) -> bool:
    if step and step["type"] == "Sequence":
        return all(
            map(_is_per_char_step, step.get("normalizers", step.get("pretokenizers")))
        )
    return step in _PER_CHAR_NORMALIZERS


def _words(texts: pa.Array) -> Words:
    """Split on whitespace, detaching periods and commas to improve the word cache hit rate."""
    return split_on_whitespace(
        pc.replace_substring_regex(texts, "([a-z])([.,])", r"\1 \2")
    )
