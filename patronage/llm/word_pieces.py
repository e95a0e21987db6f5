"""Count greedy WordPiece tokens in linear time, without materializing them (LinMaxMatch, Song et al. 2021).

When the trie has no edge for the next character, a failure link points to the node for the suffix that remains after
popping the longest matching pieces. The number of pops is precomputed, so matching never backtracks.
"""

import string
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.llm import arrays
from patronage.llm.tables import with_struct_fields
from patronage.llm.trie import NO_NODE, ROOT, DoubleArrayTrie
from patronage.llm.vocabulary import WORD_BOUNDARY_MARKER, Vocabulary

CONTINUATION_PREFIX = "##"
# Words never contain spaces, so a space can safely mark continuation pieces in the trie.
_CONTINUATION_MARKER = " "
_BLANK, _PUNCTUATION, _WORDLIKE = range(3)


def to_word_pieces(vocabulary: Vocabulary) -> list[str]:
    """Convert a SentencePiece vocabulary to WordPiece notation. Single characters may also start a word."""
    initial_pieces = [
        piece[1:]
        for piece in vocabulary.pieces
        if piece.startswith(WORD_BOUNDARY_MARKER)
        and WORD_BOUNDARY_MARKER not in piece[1:]
    ]
    suffixes = [
        piece for piece in vocabulary.pieces if WORD_BOUNDARY_MARKER not in piece
    ]
    prefixes = {
        piece
        for piece in initial_pieces
        if piece and not piece.startswith(CONTINUATION_PREFIX)
    }
    return sorted(prefixes | {piece for piece in suffixes if len(piece) == 1}) + [
        CONTINUATION_PREFIX + piece for piece in suffixes
    ]


class WordPieceCounter:
    """Token-counting automaton for the vocabulary ``pieces``, in which continuation pieces start with ``##``."""

    def __init__(self, pieces: Iterable[str]):
        valid_pieces = [
            piece
            for piece in pieces
            if piece
            and piece != CONTINUATION_PREFIX
            and _CONTINUATION_MARKER not in piece
        ]
        keys = [
            piece.replace(
                CONTINUATION_PREFIX,
                _CONTINUATION_MARKER,
                piece.startswith(CONTINUATION_PREFIX),
            )
            for piece in valid_pieces
        ]
        self._trie = trie = DoubleArrayTrie(
            {_CONTINUATION_MARKER: NO_NODE} | dict.fromkeys(keys, 1)
        )
        self._inner_root = int(
            trie.step(
                np.array([ROOT]), trie.labels(np.array([ord(_CONTINUATION_MARKER)]))
            )[0]
        )
        base = trie.base.tolist()
        check = trie.check.tolist()
        value = trie.value.tolist()
        failure_links = [NO_NODE] * len(base)
        failure_pops = [0] * len(base)
        for node in trie.nodes[1:].tolist():
            if value[node] != NO_NODE:
                failure_links[node], failure_pops[node] = self._inner_root, 1
                continue
            parent = check[node]
            label = node - base[parent]
            fallback = failure_links[parent]
            pop_count = failure_pops[parent]
            while fallback != NO_NODE and check[base[fallback] + label] != fallback:
                fallback, pop_count = (
                    failure_links[fallback],
                    pop_count + failure_pops[fallback],
                )
            if fallback != NO_NODE:
                failure_links[node], failure_pops[node] = (
                    base[fallback] + label,
                    pop_count,
                )
        self._links = np.array(failure_links, np.int32)
        self._pops = np.array(failure_pops, np.int32)

    def count(self, texts: pa.Array) -> pa.StructArray:
        code_points, text_starts = arrays.code_points(texts)
        char_classes = arrays.map_code_points(code_points, _char_class)
        is_boundary = (char_classes[1:] != char_classes[:-1]) | (
            char_classes[1:] == _PUNCTUATION
        )
        word_starts = np.flatnonzero(is_boundary & (char_classes[1:] != _BLANK)) + 1
        word_ends = np.flatnonzero(is_boundary & (char_classes[:-1] != _BLANK)) + 1
        piece_counts = self._pieces_per_word(
            self._trie.labels(code_points), word_starts, word_ends
        )
        word_offsets = np.searchsorted(word_starts, text_starts)
        totals = [
            np.diff(arrays.lengths_to_offsets(values)[word_offsets])
            for values in (np.maximum(piece_counts, 1), piece_counts == 0)
        ]
        return pa.StructArray.from_arrays(
            [np.diff(word_offsets), *totals], ["n_words", "n_tokens", "n_unknown"]
        )

    def _pieces_per_word(
        self, labels: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the pieces in each word, vectorized across words. A word that cannot be tokenized gets 0."""
        piece_counts = np.zeros(len(positions), np.int64)
        word_ids = np.arange(len(positions))
        nodes = np.full(len(word_ids), ROOT, np.int32)
        pop_counts = np.zeros(len(word_ids), np.int32)
        while len(word_ids) > arrays.FEW_WORDS:
            # Positions past the end of a word map to label 0, which forces failure transitions until no suffix remains.
            children = self._trie.step(
                nodes, labels.take(positions) * (positions < ends)
            )
            failed = children == NO_NODE
            pop_counts += self._pops.take(nodes) * failed
            nodes = np.where(failed, self._links.take(nodes), children)
            positions = positions + ~failed
            is_complete = (nodes == self._inner_root) & (positions == ends)
            piece_counts[word_ids[is_complete]] = pop_counts[is_complete]
            active = np.flatnonzero(~is_complete & (nodes != NO_NODE))
            state = (word_ids, nodes, pop_counts, positions, ends)
            word_ids, nodes, pop_counts, positions, ends = (
                array.take(active) for array in state
            )
        for word_id, node, pop_count, position, end in np.column_stack(
            [word_ids, nodes, pop_counts, positions, ends]
        ).tolist():
            piece_counts[word_id] = self._finish_word(
                labels[position:end], node, pop_count
            )
        return piece_counts

    def _finish_word(self, labels: np.ndarray, node: int, pop_count: int) -> int:
        """Run the rest of a single word through the automaton."""
        base, check, failure_links, failure_pops = map(
            memoryview, (self._trie.base, self._trie.check, self._links, self._pops)
        )
        for label in memoryview(labels):
            while check[child := base[node] + label] != node:
                node, pop_count = failure_links[node], pop_count + failure_pops[node]
                if node == NO_NODE:
                    return 0
            node = child
        while node not in (self._inner_root, NO_NODE):
            node, pop_count = failure_links[node], pop_count + failure_pops[node]
        return 0 if node == NO_NODE else pop_count


def count_tokens(documents: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, replacing existing columns with those names.

    Words are split on whitespace, and each punctuation mark is a separate word. Case is preserved and word length is
    unlimited. A word that cannot be tokenized counts as one unknown token. Null and empty texts get zero counts,
    duplicate rows get identical counts, and empty input gives empty output.
    """
    count_udf = arrays.make_text_udf(
        counter.count, "n_words long, n_tokens long, n_unknown long"
    )
    return with_struct_fields(documents, count_udf("text"))


def _char_class(character: str) -> int:
    if character.isspace():
        return _BLANK
    is_punctuation = character in string.punctuation or unicodedata.category(
        character
    ).startswith("P")
    return _PUNCTUATION if is_punctuation else _WORDLIKE
