"""Benchmark decontamination: BM25 retrieval of test items for every passage, then verification.

The test items form an inverted index that is serialized with the tasks, so the corpus is read once
and never shuffled. Each document is split into overlapping passages, and each passage is a query
that retrieves all items above a threshold using block-max WAND. A candidate item is a leak if
verification finds enough of its question or answer in the passage.

The index terms are word bigrams. With unigrams, any long passage in the same language would reach
much of an item's score. A passage's relevance is its BM25 score normalised by the item's
self-score. A leak can cover a tiny fraction of a long item, so each item has its own threshold,
low enough to retrieve every passage that would pass verification.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    substr,
)

from offerloom.llm.block_max import BlockMaxIndex
from offerloom.llm.texts import (
    Words,
    concatenated_ranges,
    map_slices,
    counts_to_offsets,
    tokenize_for_search,
    sanitize_text,
)

MAX_ITEM_BYTES = 32 * 1024 * 1024

_K1, _B = 1.2, 0.75
_BLOCK_ITEMS = 8
_LEAK_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("passage", pa.int32()),
        ("relevance", pa.float64()),
        ("question_overlap", pa.float64()),
        ("answer_overlap", pa.float64()),
    ]
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a leak of a test item.

    An item word matches if it is part of a ``run_words``-gram that also occurs in the passage. A
    leak needs ``min_words`` matching words (or all words of a shorter item), plus either
    ``min_overlap`` of the question or answer, or a contiguous match of ``quote_words`` words.
    Passages start every ``stride_words`` words and are two strides long. The stride is raised to
    the length of the longest item, so any copy fits entirely within one passage.

    A passage that shares a bigram with the item goes to verification if it reaches
    ``min_relevance`` of the item's BM25 self-score, or the lower bound for that item's leaks.
    """

    min_relevance: float = 0.2
    min_overlap: float = 0.5
    min_words: int = 10
    run_words: int = 3
    quote_words: int = 13
    stride_words: int = 64


class BenchmarkIndex:
    """A BM25 index of test items that also stores their token ids for verification."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        questions, answers = (
            items[name].combine_chunks() for name in ("question", "answer")
        )
        tokens = tokenize_for_search(
            pc.binary_join_element_wise(questions, answers, " ")
        )
        encoded = tokens.values.dictionary_encode()
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._offsets = tokens.offsets
        self._words = encoded.indices.to_numpy().astype(np.int64)
        self._question_words = np.diff(tokenize_for_search(questions).offsets)
        self._stride = int(np.diff(tokens.offsets).max(initial=rule.stride_words))

        positions, bigrams = self._pairs(self._words, tokens)
        self._terms, term_ids = np.unique(bigrams, return_inverse=True)
        n_terms = max(len(self._terms), 1)
        postings, posting_indices, term_freqs = np.unique(
            tokens.owners()[positions] * n_terms + term_ids,
            return_inverse=True,
            return_counts=True,
        )
        item_indices, term_ids = np.divmod(postings, n_terms)
        weights = _bm25_weights(item_indices, term_ids, term_freqs, len(items))
        weights = weights / np.bincount(item_indices, weights)[item_indices]

        # A repeated bigram scores only once, so split its weight across its occurrences.
        bigram_weights = (weights / term_freqs)[posting_indices]
        bounds = np.searchsorted(positions, tokens.offsets)
        min_relevances = [
            _min_leak_relevance(bigram_weights[start:end], n_question_words, rule)
            for start, end, n_question_words in zip(
                bounds, bounds[1:], self._question_words
            )
        ]
        self._thresholds = np.minimum(min_relevances, rule.min_relevance).clip(
            weights.min(initial=1.0)
        )
        weights = weights / self._thresholds[item_indices]
        self._index = BlockMaxIndex(
            term_ids, item_indices, weights, n_terms, _BLOCK_ITEMS
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return each text's leaked items with their most relevant passage (the first on ties)."""
        leaks_by_text: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text_idx, passage_idx, passage_tokens, item_idx, relevance in self.retrieve(
            texts
        ):
            if (
                item_idx not in leaks_by_text[text_idx]
                or relevance > leaks_by_text[text_idx][item_idx][2]
            ):
                if overlaps := self._verify(item_idx, passage_tokens):
                    leaks_by_text[text_idx][item_idx] = (
                        self._item_ids[item_idx],
                        passage_idx,
                        relevance,
                        *overlaps,
                    )
        return pa.array(
            [[leaks[i] for i in sorted(leaks)] for leaks in leaks_by_text],
            pa.list_(_LEAK_TYPE),
        )

    def retrieve(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, int, np.ndarray, int, float]]:
        """Yield every candidate match that reaches its item's threshold.

        Each is ``(text index, passage index, passage token ids, item index, relevance)``.
        """
        tokens = tokenize_for_search(texts)
        token_ids = (
            pc.index_in(tokens.values, self._vocabulary).fill_null(-1).to_numpy()
        )
        positions, bigrams = self._pairs(token_ids.astype(np.int64), tokens)
        term_ids = pc.index_in(bigrams, pa.array(self._terms)).fill_null(-1).to_numpy()
        positions = positions[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]

        passage_counts = np.maximum(-(-np.diff(tokens.offsets) // self._stride) - 1, 1)
        text_indices = np.repeat(np.arange(len(texts)), passage_counts)
        passage_indices = concatenated_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        starts = tokens.offsets[text_indices] + passage_indices * self._stride
        ends = np.minimum(starts + 2 * self._stride, tokens.offsets[text_indices + 1])

        term_starts = np.searchsorted(positions, starts)
        term_counts = np.maximum(np.searchsorted(positions, ends - 1) - term_starts, 0)
        n_terms = max(len(self._terms), 1)
        query_terms = np.repeat(np.arange(len(starts)) * n_terms, term_counts)
        query_terms = np.sort(
            query_terms + term_ids[concatenated_ranges(term_starts, term_counts)]
        )
        query_indices, query_terms = np.divmod(
            query_terms[np.diff(query_terms, prepend=-1) > 0], n_terms
        )
        offsets = counts_to_offsets(np.bincount(query_indices, minlength=len(starts)))
        for query_idx, item_idx, score in self._index.above(query_terms, offsets, 1.0):
            passage_tokens = token_ids[starts[query_idx] : ends[query_idx]]
            relevance = score * float(self._thresholds[item_idx])
            yield text_indices[query_idx], passage_indices[
                query_idx
            ], passage_tokens, item_idx, round(relevance, 9)

    def _pairs(
        self, token_ids: np.ndarray, tokens: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and codes of bigrams of in-vocabulary words within each text."""
        in_vocab = token_ids >= 0
        positions = np.flatnonzero(
            in_vocab[:-1] & in_vocab[1:] & (np.diff(tokens.owners()) == 0)
        )
        return (
            positions,
            token_ids[positions] * len(self._vocabulary) + token_ids[positions + 1],
        )

    def _verify(
        self, item_idx: int, passage_tokens: np.ndarray
    ) -> tuple[float, float] | None:
        """Return the question and answer overlap ratios, or None if the passage is not a leak."""
        item_tokens = self._words[self._offsets[item_idx] : self._offsets[item_idx + 1]]
        rule = self._rule
        shared_mask = _shared_word_mask(
            item_tokens, passage_tokens, min(rule.run_words, len(item_tokens))
        )
        if shared_mask.sum() < min(rule.min_words, len(item_tokens)):
            return None
        masks = np.split(shared_mask, [self._question_words[item_idx]])
        q_overlap, a_overlap = (mask.sum() / max(len(mask), 1) for mask in masks)
        has_quote = _shared_word_mask(
            item_tokens, passage_tokens, rule.quote_words
        ).any()
        return (
            (q_overlap, a_overlap)
            if has_quote or max(q_overlap, a_overlap) >= rule.min_overlap
            else None
        )


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each test item's ``text``, returning ``item_id, question, answer``.

    The answer is the text after the last question mark, falling back to the last sentence or line.
    A single-sentence text becomes the question, with an empty answer.
    """
    text = sanitize_text("text")
    question = coalesce(
        nullif(regexp_extract(text, r"(?s)^(.*\?)\s*+\S", 1), lit("")),
        nullif(
            regexp_extract(text, r"(?s)^(.*(?:[.!](?=\s)|\S(?=\R)))\s++\S", 1), lit("")
        ),
        text,
    )
    answer = btrim(substr(text, length(question) + 1), lit(" \t\r\n"))
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def index_benchmark(
    items: DataFrame, rule: LeakRule = LeakRule(), max_bytes: int = MAX_ITEM_BYTES
) -> BenchmarkIndex:
    """Build an index over ``items`` (``item_id``, ``question``, ``answer``).

    Null questions and answers are treated as empty, and items with fewer than two words never
    match. Rows are deduplicated and other columns are ignored. The size is checked before
    collecting to the driver: a benchmark over ``max_bytes`` raises ``ValueError``, and can be
    applied in batches instead.
    """
    text_cols = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    items = items.select(col("item_id").cast("bigint"), *text_cols).distinct()
    size = items.agg(
        F.sum(octet_length("question") + octet_length("answer") + 16)
    ).first()[0]
    if (size or 0) > max_bytes:
        raise ValueError(
            f"the items take {size} bytes: raise max_bytes or apply them in parts"
        )
    sorted_items = items.toArrow().sort_by(
        [(name, "ascending") for name in items.columns]
    )
    return BenchmarkIndex(sorted_items, rule)


def find_leaks(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return ``doc_id, contaminated, leaks`` for each row of ``docs`` (``doc_id``, ``text``).

    Each leak is a struct of ``item_id, passage, relevance, question_overlap, answer_overlap``.
    Matching ignores case, punctuation and whitespace. Null or empty texts are never flagged, and an
    empty benchmark flags nothing. Null and duplicate ids pass through, other columns are ignored,
    and empty input gives empty output.
    """
    leaks_df = docs.select("doc_id", _leaks_column(index).alias("leaks"))
    return leaks_df.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Filter out the rows of ``docs`` that contain a leak, keeping all columns."""
    return docs.where(F.size(_leaks_column(index)) == 0)


def _leaks_column(index: BenchmarkIndex) -> Column:
    return map_slices("text", pa.list_(_LEAK_TYPE), lambda: index.leaks)


def _bm25_weights(
    item_indices: np.ndarray, term_ids: np.ndarray, term_freqs: np.ndarray, n_items: int
) -> np.ndarray:
    doc_freqs = np.bincount(term_ids)[term_ids]
    idf = np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    relative_length = (
        np.bincount(item_indices, term_freqs)[item_indices]
        * n_items
        / max(term_freqs.sum(), 1)
    )
    return (
        idf
        * term_freqs
        * (_K1 + 1)
        / (term_freqs + _K1 * (1 - _B + _B * relative_length))
    )


def _min_leak_relevance(
    weights: np.ndarray, n_question_words: int, rule: LeakRule
) -> float:
    """Return a lower bound on an item's leak relevance, given its bigram weights in text order."""
    n_words = len(weights) + 1
    ngram_size = min(rule.run_words, n_words)

    def min_bigrams(n_shared_words: int) -> int:
        return n_shared_words - n_shared_words // ngram_size

    def min_overlap_weight(start: int, end: int) -> float:
        """Return the minimum weight meeting ``min_overlap`` in a span and ``min_words`` overall."""
        span = slice(max(start - 1, 0), end)
        # Round first: floating-point error can push the product just above an integer.
        n_required = min_bigrams(math.ceil(round(rule.min_overlap * (end - start), 9)))
        span_weights = np.sort(weights[span])
        remaining_weights = np.sort(
            np.append(span_weights[n_required:], np.delete(weights, span))
        )
        n_extra = max(min_bigrams(min(rule.min_words, n_words)) - n_required, 0)
        return span_weights[:n_required].sum() + remaining_weights[:n_extra].sum()

    spans = ((0, n_question_words), (n_question_words, n_words))
    overlap_bound = min(
        min_overlap_weight(start, end) for start, end in spans if start < end
    )
    prefix_sums = np.append(0.0, np.cumsum(weights))
    quote_end_sums = prefix_sums[rule.quote_words - 1 :]
    return (quote_end_sums - prefix_sums[: len(quote_end_sums)]).min(
        initial=overlap_bound
    )


def _shared_word_mask(
    item_tokens: np.ndarray, passage_tokens: np.ndarray, n: int
) -> np.ndarray:
    """Return a mask of the item words covered by an n-gram that also occurs in the passage."""

    def iter_ngrams(tokens: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(tokens[offset:] for offset in range(n)))

    passage_ngrams = set(iter_ngrams(passage_tokens.tolist()))
    mask = np.zeros(len(item_tokens), bool)
    for start, ngram in enumerate(iter_ngrams(item_tokens.tolist())):
        if ngram in passage_ngrams:
            mask[start : start + n] = True
    return mask
