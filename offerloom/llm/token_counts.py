"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is stored as a trie with failure links (Song et al., 2021). When a node has no edge
for the next character, the longest-match rule pops pieces off the front of the consumed input and
resumes at the node for the remaining suffix. Failure links and pop counts are precomputed, so no
character is read twice and words need no length limit.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from offerloom.llm.texts import (
    ArrayFunction,
    map_slices,
    memoize_per_word,
    split_on_whitespace,
)
from offerloom.llm.vocabularies import CONTINUATION_PREFIX

# Each Unicode punctuation mark and ASCII symbol is treated as a separate word.
_PUNCTUATION_PATTERN = r"[\pP!-/:-@\[-`{-~]"
_UNICODE_SPACE_PATTERN = r"[^\PZ ]|\x{85}"
_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NOWHERE = -1
_COUNTS_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "n_tokens", "n_unknown")]
)


class LongestMatchAutomaton:
    """WordPiece vocabulary trie with separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.failure = [_NOWHERE] * len(self.edges)
        self.popped = [0] * len(self.edges)
        # Failure links point to shallower nodes, so BFS computes each link before it is needed.
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _CONTINUATION_ROOT, 1
                else:
                    self._link(node, parent, character)
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in a non-empty word, or 0 if it cannot be tokenized."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, num_pieces = _WORD_ROOT, 0
        for character in word:
            while character not in edges[node]:
                num_pieces += popped[node]
                node = failure[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][character]
        while node != _CONTINUATION_ROOT:
            num_pieces += popped[node]
            node = failure[node]
            if node == _NOWHERE:
                return 0
        return num_pieces

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _CONTINUATION_ROOT if is_continuation else _WORD_ROOT
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _link(self, node: int, parent: int, character: str) -> None:
        suffix_node = self.failure[parent]
        popped = self.popped[parent]
        while suffix_node != _NOWHERE and character not in self.edges[suffix_node]:
            suffix_node, popped = (
                self.failure[suffix_node],
                popped + self.popped[suffix_node],
            )
        if suffix_node != _NOWHERE:
            self.failure[node], self.popped[node] = (
                self.edges[suffix_node][character],
                popped,
            )


def count_tokens(
    docs: DataFrame, vocabulary: Sequence[str], lower_case: bool = False
) -> DataFrame:
    """Count the words and tokens in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_words, n_tokens, n_unknown``. Words are split on whitespace, and each
    punctuation mark is a separate word. A word that cannot be tokenized with ``vocabulary`` counts
    as one token and is included in ``n_unknown``. All counts are zero for a null, empty or blank
    text. Null and duplicate ids pass through, other columns are ignored, and empty input produces
    empty output. No shuffle is required.
    """
    automaton = LongestMatchAutomaton(vocabulary)

    def init_task() -> ArrayFunction:
        count_pieces = memoize_per_word(
            lambda words: pa.array(map(automaton.count, words.to_pylist()), pa.int32())
        )

        def count_batch(texts: pa.Array) -> pa.Array:
            texts = pc.utf8_lower(texts) if lower_case else texts
            texts = pc.replace_substring_regex(texts, _UNICODE_SPACE_PATTERN, " ")
            words = split_on_whitespace(
                pc.replace_substring_regex(texts, _PUNCTUATION_PATTERN, r" \0 ")
            )
            piece_counts = count_pieces(words.values).to_numpy()
            unknown_counts = words.totals(piece_counts == 0)
            columns = [
                np.diff(words.offsets),
                words.totals(piece_counts) + unknown_counts,
                unknown_counts,
            ]
            return pa.StructArray.from_arrays(columns, type=_COUNTS_TYPE)

        return count_batch

    counts_df = docs.select(
        "doc_id", map_slices("text", _COUNTS_TYPE, init_task).alias("counts")
    )
    return counts_df.select("doc_id", "counts.*")
