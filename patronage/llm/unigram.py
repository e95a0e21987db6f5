"""SentencePiece encoding and decoding with the unigram model (Kudo 2018).

Text is not normalised: a space is prepended and spaces are treated as the word boundary marker. The Viterbi algorithm
then finds the sequence of pieces with the highest total log score. With byte fallback, any text round-trips losslessly.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm import arrays
from patronage.llm.tables import with_struct_fields
from patronage.llm.trie import NO_NODE, ROOT, DoubleArrayTrie
from patronage.llm.vocabulary import WORD_BOUNDARY_MARKER, Vocabulary

# Out-of-vocabulary characters score UNKNOWN_PENALTY below the lowest piece. Unknown tokens decode to UNKNOWN_TEXT.
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " ⁇ "
# Words are deduplicated within a slice, so larger slices have fewer words to segment per byte.
_SLICE_BYTES = 4 * arrays.SLICE_BYTES
_POSITIONS_PER_BATCH = 2**15


class UnigramTokenizer:
    def __init__(self, vocabulary: Vocabulary):
        # Trie keys use real spaces, so a literal marker in the input matches no piece and is preserved as bytes.
        piece_to_id = {
            piece.replace(WORD_BOUNDARY_MARKER, " "): token_id
            for piece, token_id in vocabulary.pieces.items()
        }
        self._trie = DoubleArrayTrie(piece_to_id)
        self._longest = max(map(len, piece_to_id), default=1)
        self._spans_words = any(" " in piece.lstrip(" ") for piece in piece_to_id)
        self._unknown_id = vocabulary.unknown_id
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._fallback = len(vocabulary.log_scores)
        min_score = vocabulary.log_scores[list(piece_to_id.values())].min(initial=0)
        # Indexed by token id, with two extra entries: the fallback id and NO_NODE (index -1).
        self._scores = np.append(
            vocabulary.log_scores, [min_score - UNKNOWN_PENALTY, -np.inf]
        )
        surfaces = {token_id: piece.encode() for piece, token_id in piece_to_id.items()}
        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(vocabulary.byte_ids)
        }
        surfaces[vocabulary.unknown_id] = UNKNOWN_TEXT.encode()
        self._surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in range(self._fallback)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        codes, text_starts = arrays.code_points(texts)
        is_boundary = np.zeros(len(codes), bool)
        if not self._spans_words:
            is_boundary[1:] = (codes[1:] == arrays.SPACE) & (codes[:-1] != arrays.SPACE)
        is_boundary[text_starts] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds * codes.itemsize), pa.py_buffer(codes)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        first_words = np.searchsorted(bounds, text_starts)
        is_empty_text = np.zeros(len(words), bool)
        is_empty_text[first_words[:-1][np.diff(text_starts) == 1]] = True
        tokens = self._segment(words.dictionary).take(
            pa.array(words.indices.to_numpy(), mask=is_empty_text)
        )
        offsets = tokens.offsets.to_numpy()[first_words]
        return pa.ListArray.from_arrays(offsets, tokens.values, mask=texts.is_null())

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(self._unknown_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < self._fallback), ids, self._unknown_id)
        )
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        rows = pa.LargeListArray.from_arrays(
            offsets, surfaces, mask=token_ids.is_null()
        )
        joined = pc.binary_join(rows, pa.scalar(b"", pa.large_binary())).to_pylist()
        texts = [
            None if raw is None else raw.removeprefix(b" ").decode(errors="replace")
            for raw in joined
        ]
        return pa.array(texts, pa.string())

    def _segment(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the highest-scoring token ids for each UTF-32 encoded word, vectorised across words."""
        bounds = arrays.lengths_to_offsets(pc.binary_length(words).to_numpy() // 4)
        codes = np.frombuffer(words.buffers()[2] or b"", np.uint32, bounds[-1])
        lattice = self._lattice(codes)
        steps = self._best_steps(lattice, bounds)
        is_start = np.zeros(len(codes), bool)
        positions, ends = bounds[:-1], bounds[1:]
        while len(positions) > arrays.FEW_WORDS:
            is_start[positions] = True
            positions = positions + steps[positions]
            positions, ends = positions[positions < ends], ends[positions < ends]
        for position, end in zip(positions.tolist(), ends.tolist(), strict=True):
            while position < end:
                is_start[position], position = True, position + steps.item(position)
        starts = np.flatnonzero(is_start)
        ids, id_counts = self._spell_out(
            lattice[steps[starts] - 1, starts], codes[starts]
        )
        offsets = arrays.lengths_to_offsets(id_counts)[np.searchsorted(starts, bounds)]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _lattice(self, codes: np.ndarray) -> np.ndarray:
        """Build the lattice, where entry [n - 1, p] is the id of the piece of length n that starts at position p."""
        labels = np.pad(self._trie.labels(codes), (0, self._longest))
        positions = np.arange(len(codes))
        nodes = np.full(len(codes), ROOT, np.int32)
        levels = []
        while len(levels) < self._longest and (len(nodes) or not levels):
            nodes = self._trie.step(nodes, labels.take(positions + len(levels)))
            active = np.flatnonzero(nodes != NO_NODE)
            positions = positions.take(active)
            nodes = nodes.take(active)
            levels.append(np.full(len(codes), NO_NODE, np.int32))
            levels[-1][positions] = self._trie.value.take(nodes)
        levels[0][levels[0] == NO_NODE] = self._fallback
        return np.stack(levels)

    def _best_steps(self, lattice: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the length of the first piece on the Viterbi path from each position to the end of its word."""
        steps = np.ones(lattice.shape[1], np.int64)
        longest_words, other_words = np.split(
            np.argsort(-np.diff(bounds), kind="stable"), [arrays.FEW_WORDS]
        )
        for start, stop in zip(
            bounds[longest_words], bounds[longest_words + 1], strict=True
        ):
            steps[start:stop] = self._best_steps_of_word(lattice[:, start:stop])
        lengths = np.diff(bounds)[other_words]
        ends = bounds[1:][other_words]
        active_counts = np.searchsorted(
            -lengths, -np.arange(1, lengths.max(initial=0) + 1), "right"
        )
        # Row n - 1 holds each word's best score for the suffix starting n characters after the current position.
        suffix_scores = np.zeros((1, len(other_words)))
        for suffix_length, count in enumerate(active_counts, 1):
            positions = ends[:count] - suffix_length
            suffix_scores = suffix_scores[: len(lattice), :count]
            totals = (
                self._scores[lattice[: len(suffix_scores), positions]] + suffix_scores
            )
            steps[positions] = totals.argmax(axis=0) + 1
            suffix_scores = np.vstack([totals.max(axis=0), suffix_scores])
        return steps

    def _best_steps_of_word(self, lattice: np.ndarray) -> memoryview:
        """Compute ``_best_steps`` for a single word, iterating backwards over its pieces.

        At each position the shortest piece is visited last, so it wins ties.
        """
        size = lattice.shape[1]
        best_scores = memoryview(np.full(size + len(lattice), -np.inf))
        steps = memoryview(np.ones(size, np.int64))
        best_scores[size] = 0.0
        for start in reversed(range(0, size, _POSITIONS_PER_BATCH)):
            offsets, levels = np.nonzero(
                lattice[:, start : start + _POSITIONS_PER_BATCH].T != NO_NODE
            )
            pieces = (
                start + offsets,
                levels + 1,
                self._scores[lattice[levels, start + offsets]],
            )
            for position, length, score in zip(
                *(field[::-1].tolist() for field in pieces), strict=True
            ):
                if (total := score + best_scores[position + length]) >= best_scores[
                    position
                ]:
                    best_scores[position], steps[position] = total, length
        return steps

    def _spell_out(
        self, ids: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand fallback ids into UTF-8 byte ids. Return the ids and the number of ids produced per input token."""
        is_fallback = ids == self._fallback
        id_counts = np.ones(len(ids), np.int64)
        if not len(self._byte_ids):
            return (
                np.where(is_fallback, self._unknown_id, ids).astype(np.int32),
                id_counts,
            )
        id_counts[is_fallback] += np.searchsorted(
            [0x80, 0x800, 0x10000], codes[is_fallback], "right"
        )
        ids = np.repeat(ids, id_counts)
        utf8_bytes = codes[is_fallback].tobytes().decode("utf-32-le").encode()
        ids[ids == self._fallback] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, id_counts


def encode_documents(documents: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips``, replacing any existing columns with those names.

    ``round_trips`` is true if decoding the ids reproduces the text. Empty text has no tokens; null text has null ids
    and a count of 0. Ties between paths go to the one whose first differing piece is shorter. Texts and words may be
    of any length, duplicate rows are encoded identically, and empty input produces empty output.
    """

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        counts = pc.list_value_length(ids).fill_null(0).cast(pa.int64())
        round_trips = pc.equal(tokenizer.decode(ids), texts).fill_null(True)
        return pa.StructArray.from_arrays(
            [ids, counts, round_trips], ["token_ids", "n_tokens", "round_trips"]
        )

    result_type = "token_ids array<int>, n_tokens long, round_trips boolean"
    return with_struct_fields(
        documents,
        arrays.make_text_udf(encode, result_type, max_bytes=_SLICE_BYTES)("text"),
    )


def decode_documents(encoded: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, which is null where ``token_ids`` is null.

    Control tokens decode to an empty string, out-of-vocabulary ids to ``UNKNOWN_TEXT``, and invalid UTF-8 to U+FFFD.
    """

    def decode(token_ids: pa.Array) -> pa.Array:
        chunk_starts = range(0, max(len(token_ids), 1), 256)
        return pa.concat_arrays(
            [tokenizer.decode(token_ids[start : start + 256]) for start in chunk_starts]
        )

    return encoded.withColumn("text", F.arrow_udf(decode, "string")("token_ids"))
