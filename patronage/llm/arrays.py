"""Vectorized helpers that process batches of text as flat NumPy arrays within a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = ord(" ")
# Small enough for a slice's temporary arrays to fit in the CPU cache.
SLICE_BYTES = 256 * 1024
# For this few words, a scalar loop is faster than the vectorized path, where each step costs several NumPy calls.
FEW_WORDS = 64


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield size-bounded row slices of ``texts``. A text larger than ``max_bytes`` gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                max_bytes + (end_offsets[start - 1] if start else 0),
                "right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, **limits: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to bounded slices of a text column and any additional columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = list(iter_slices(columns[0], **limits)) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes, with a space before each text and after the last, and those spaces' offsets."""
    encoded = _to_bytes_list(texts)
    return np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8), lengths_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``utf8_bytes``, but return Unicode code points. Invalid UTF-8 is replaced with U+FFFD."""
    decoded = [text.decode(errors="replace") for text in _to_bytes_list(texts)]
    joined = " ".join(["", *decoded, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), lengths_to_offsets(
        [len(text) + 1 for text in decoded]
    )


def map_code_points(codes: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map every character through ``func``, calling it once per distinct character."""
    lookup_table = np.zeros(int(codes.max()) + 1, np.uint32)
    lookup_table[codes] = 1
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup_table.take(codes)


def lower_letter(character: str) -> int:
    """Return the lowercase code point of a letter, or 0 for any other character."""
    return ord(character.lower()[0]) if character.isalpha() else 0


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than the hash table of ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def sorted_index_of(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class WordSpans:
    """Word spans, defined as runs of non-zero ``symbols``, in concatenated texts that begin at ``text_starts``."""

    def __init__(self, symbols: np.ndarray, text_starts: np.ndarray):
        in_word = symbols != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.first_of_text = np.searchsorted(boundaries[::2], text_starts)
        self.per_text = np.diff(self.first_of_text)
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        word_symbols = symbols[in_word]
        positions = np.arange(len(word_symbols)) - np.repeat(self._starts, self.lengths)
        coefficients = splitmix64(
            np.arange(self.lengths.max(initial=0), dtype=np.uint64)
        )
        self._sums = np.zeros(len(word_symbols) + 1, np.uint64)
        np.cumsum(coefficients[positions] * word_symbols, out=self._sums[1:])

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit multilinear hash of each word, or of its first ``prefix`` symbols."""
        lengths = self.lengths if prefix is None else np.minimum(self.lengths, prefix)
        return splitmix64(self._sums[self._starts + lengths] - self._sums[self._starts])


def to_list_array(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]).astype(np.int32), values
    )


def list_array_to_numpy(list_array: pa.ListArray) -> list[np.ndarray]:
    """Return the rows of a list column as views of a single NumPy array. Null rows become empty arrays."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )
    return [
        values[start:stop]
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
    ]


def _to_bytes_list(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
