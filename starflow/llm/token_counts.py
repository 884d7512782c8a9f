"""Greedy WordPiece token counting with a linear-time longest-match automaton (Song et al., 2021).

The vocabulary is stored as a trie. On a mismatch, a failure link gives the node to resume from, and
a precomputed pop count gives the number of tokens emitted. Pieces are never materialized, and each
character is read once.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starflow.llm.arrays import run_sums, struct_array
from starflow.llm.documents import text_column, with_struct_fields
from starflow.llm.tasks import apply_arrow_udf
from starflow.llm.vocabulary import Pieces
from starflow.llm.words import Words

_WORD_START, _WORD_REST, _DEAD_END = 0, 1, -1
_FIELDS = ("n_words", "n_tokens", "n_unknown")


class LongestMatch:
    """Longest-match automaton over word-initial and continuation pieces."""

    def __init__(self, prefixes: Iterable[str], suffixes: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in prefixes}
        terminal_nodes |= {self._insert(_WORD_REST, piece) for piece in suffixes}
        self._links = [_DEAD_END] * len(self._children)
        self._pops = [0] * len(self._children)
        self._link(terminal_nodes)

    @classmethod
    def from_piece_model(cls, path: str | None = None) -> "LongestMatch":
        """Load a SentencePiece model. Boundary-marked pieces and single characters start words."""
        pieces = Pieces.load(path).ids
        suffixes = [piece for piece in pieces if not piece.startswith(" ")]
        prefixes = [
            piece.lstrip(" ") for piece in pieces if piece[0] == " " or len(piece) == 1
        ]
        return cls(prefixes, suffixes)

    @classmethod
    def from_word_piece_file(cls, path: str) -> "LongestMatch":
        """Load a WordPiece file with one piece per line, where ``##`` marks continuation pieces."""
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        suffixes = [piece[2:] for piece in pieces if piece.startswith("##")]
        return cls([piece for piece in pieces if not piece.startswith("##")], suffixes)

    def count(self, word: str) -> int:
        """Return a word's greedy longest-match token count, or 0 if it cannot be tokenized."""
        children = self._children
        links = self._links
        pops = self._pops
        node, token_count = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                token_count = token_count + pops[node]
                node = links[node]
                if node == _DEAD_END:
                    return 0
            node = children[node][character]
        while node not in (_WORD_REST, _DEAD_END):
            token_count = token_count + pops[node]
            node = links[node]
        return token_count if node == _WORD_REST else 0

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute each node's failure link and pop count from its parent's, breadth first."""
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _WORD_REST, 1
                    continue
                target = self._links[parent]
                pops = self._pops[parent]
                while target != _DEAD_END and character not in self._children[target]:
                    target, pops = self._links[target], pops + self._pops[target]
                if target != _DEAD_END:
                    self._links[node], self._pops[node] = (
                        self._children[target][character],
                        pops,
                    )


def count_tokens(docs: DataFrame, automaton: LongestMatch | None = None) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text, without a shuffle.

    Words are split on whitespace and have no length limit. A word that cannot be tokenized counts
    as one unknown token. Null and empty texts get zero counts, and duplicate rows are each counted.
    Other columns may be null and pass through, unless their names collide with an output column.
    Empty input produces empty output.
    """
    automaton = automaton or LongestMatch.from_piece_model()

    def count_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        unique_words, word_ids = words.distinct()
        counts = np.fromiter(
            map(automaton.count, unique_words.to_numpy(False)), np.int64
        )[word_ids]
        n_unknown = run_sums(counts == 0, words.offsets)
        n_known = run_sums(counts, words.offsets)
        return struct_array(
            n_words=words.counts, n_tokens=n_known + n_unknown, n_unknown=n_unknown
        )

    result_type = ", ".join(f"{name} long" for name in _FIELDS)
    return with_struct_fields(
        docs,
        apply_arrow_udf(docs.sparkSession, count_batch, result_type, text_column()),
        _FIELDS,
    )
