"""Count greedy longest-match WordPiece tokens in linear time without materializing them (Song et al. 2021).

The vocabulary is a trie with two roots, one for word-initial pieces and one for continuation pieces. When a node
has no edge for the next character, the pieces that greedy matching would have emitted are known in advance. Each
node therefore stores their count (failure pops) and the node where matching resumes (failure link), so the input
is scanned without backtracking.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from screenmart.llm.arrays import numbered, split_words, segment_sums
from screenmart.llm.corpus import document_id
from screenmart.llm.tasks import Columns, apply_text_udf

CONTINUATION_PREFIX = "##"
_WORD_START_PREFIX = "\N{LOWER ONE EIGHTH BLOCK}"
_FIRST_ROOT, _LATER_ROOT, _DEAD_END = 0, 1, -1


def read_vocabulary(path: str) -> list[str]:
    """Read a text file with one piece per line, or a SentencePiece ``.model``, as a WordPiece vocabulary.

    SentencePiece marks word-initial pieces rather than continuation pieces. Its single characters are allowed in
    both positions, and its control symbols and byte fallbacks are excluded.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if not piece.startswith(_WORD_START_PREFIX):
            pieces.add(CONTINUATION_PREFIX + piece)
        if piece.startswith(_WORD_START_PREFIX) or len(piece) == 1:
            pieces.add(piece.lstrip(_WORD_START_PREFIX))
    return sorted(pieces - {""})


class PieceCounter:
    """A token-counting automaton for a vocabulary in which ``##`` marks continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._failure = [_DEAD_END] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_FIRST_ROOT, _LATER_ROOT])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                link = (
                    (_LATER_ROOT, 1)
                    if node in terminal_nodes
                    else self._link_through(parent, char)
                )
                self._failure[node], self._pops[node] = link
                queue.append(node)

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _LATER_ROOT if is_continuation else _FIRST_ROOT
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._edges[node].setdefault(char, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link_through(self, parent: int, char: str) -> tuple[int, int]:
        """Compute the failure link and pop count of a non-terminal child node."""
        node = self._failure[parent]
        pops = self._pops[parent]
        while node != _DEAD_END and char not in self._edges[node]:
            node, pops = self._failure[node], pops + self._pops[node]
        return (_DEAD_END, 0) if node == _DEAD_END else (self._edges[node][char], pops)

    def count_word(self, word: str) -> int:
        """Return the number of pieces in the word, or 0 if greedy matching fails."""
        edges = self._edges
        failure = self._failure
        pops = self._pops
        node, count = _FIRST_ROOT, 0
        for char in word:
            while (child := edges[node].get(char)) is None:
                node, count = failure[node], count + pops[node]
                if node == _DEAD_END:
                    return 0
            node = child
        while node not in (_LATER_ROOT, _DEAD_END):
            node, count = failure[node], count + pops[node]
        return count if node == _LATER_ROOT else 0

    def count_texts(self, texts: pa.Array) -> Columns:
        """Compute the ``count_tokens`` columns for a batch, running the automaton once per distinct word."""
        words, offsets = split_words(texts)
        indices, distinct_words = numbered(words)
        n_pieces = np.fromiter(
            map(self.count_word, distinct_words.to_numpy(zero_copy_only=False)),
            np.int64,
        )[indices]
        n_unknown = segment_sums(n_pieces == 0, offsets)
        return {
            "n_words": np.diff(offsets),
            "n_tokens": segment_sums(n_pieces, offsets) + n_unknown,
            "n_unknown": n_unknown,
        }


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Compute ``n_words``, ``n_tokens`` and ``n_unknown`` for each document without a shuffle.

    Words are split on ASCII whitespace, are not normalized, and have no length limit. A word that can't be
    tokenized counts as a single unknown token. All counts are zero for null or empty text.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))
    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    counts = apply_text_udf(
        docs.sparkSession, lambda texts: counter.value.count_texts(texts), schema
    )
    return docs.select(document_id(), counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
