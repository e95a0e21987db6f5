"""Language identification with a string kernel.

The kernel of two texts is the number of distinct character n-grams they share, of all lengths up to
``MAX_NGRAM_LENGTH``, with cosine normalization. One one-vs-rest ridge regression is fitted per language. The
regressions are restricted to the span of a set of landmark texts (the Nyström method), so executors accumulate the
normal equations and the driver only solves a landmarks-by-landmarks system.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm import arrays
from patronage.llm.tables import with_struct_fields
from patronage.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 22
# Kept small because a row index and an n-gram hash are packed into 32 bits, and a slice's presence matrix is dense.
ROWS_PER_SLICE = 256
TRAINING_TASKS = 12
# Inverse temperature of the softmax that converts regression outputs (with targets 0 and 1) into probabilities.
SHARPNESS = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` has one row per n-gram in ``vocabulary``: the landmarks' n-gram vectors times their coefficients.
    """

    languages: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        presence, vocab_indices, ngram_counts = _ngram_presence_matrix(
            texts, self.vocabulary
        )
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            outputs = (presence @ self.weights[vocab_indices]) / np.sqrt(
                np.maximum(ngram_counts, 1)
            )[:, None]
            exp_logits = np.exp(
                SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True))
            )
            labels = np.where(
                ngram_counts > 0,
                np.array(self.languages, object)[outputs.argmax(axis=1)],
                labels,
            )
            scores = np.where(
                ngram_counts > 0, 1 / exp_logits.sum(axis=1), scores
            ).round(6)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    documents: DataFrame,
    max_examples: int = 12_000,
    num_landmarks: int = 512,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang``.

    Training uses a hash-based sample of about ``max_examples`` full texts, balanced across languages. The first
    ``num_landmarks`` of them are the landmarks. If no labelled text contains a letter, the model has no languages.
    """
    labelled = documents.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull()
    )
    counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    empty_model = LanguageModel((), np.empty(0, np.uint32), np.empty((0, 0)))
    if not counts:
        return empty_model
    sample = _balanced_sample(labelled, counts, max_examples)
    ngrams_udf = arrays.make_text_udf(
        _extract_ngram_lists, "array<int>", max_rows=ROWS_PER_SLICE
    )
    landmark_table = (
        sample.orderBy("priority", "text")
        .limit(num_landmarks)
        .select(ngrams_udf("text"))
        .toArrow()
    )
    ngram_sets = [
        row.astype(np.uint32)
        for row in arrays.list_array_to_numpy(landmark_table.column(0).combine_chunks())
        if len(row)
    ]
    if not ngram_sets:
        return empty_model
    basis = _Landmarks(ngram_sets)
    languages = tuple(counts)
    sums = _normal_equations(sample, basis, languages)
    system = sums[:, : len(ngram_sets)] + ridge * basis.own_kernel()
    # Use least squares because duplicate landmarks make the system singular.
    coefficients = np.linalg.lstsq(system, sums[:, len(ngram_sets) :], rcond=1e-10)[0]
    return LanguageModel(languages, basis.vocabulary, basis.gram_weights(coefficients))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, replacing any existing columns with those names.

    Only ``text`` is read, and it is never truncated. Null texts and texts without letters get ``und`` and 0, as do
    all texts if the model has no languages. Ties are broken by language name. Duplicate rows get the same prediction,
    and empty input gives an empty result.
    """
    predict_udf = arrays.make_text_udf(
        model.predict, "lang_pred string, score double", max_rows=ROWS_PER_SLICE
    )
    return with_struct_fields(documents, predict_udf("text"))


class _Landmarks:
    def __init__(self, ngram_sets: list[np.ndarray]):
        self.vocabulary = arrays.distinct(np.concatenate(ngram_sets))
        self.norms = np.sqrt([len(ngrams) for ngrams in ngram_sets])
        self._bits = np.zeros(
            (len(self.vocabulary), (len(ngram_sets) + 7) // 8), np.uint8
        )
        for i, ngrams in enumerate(ngram_sets):
            self._bits[np.searchsorted(self.vocabulary, ngrams), i // 8] |= 128 >> i % 8

    def kernel(self, texts: pa.Array) -> np.ndarray:
        presence, vocab_indices, ngram_counts = _ngram_presence_matrix(
            texts, self.vocabulary
        )
        shared_counts = sum(
            presence[:, block] @ self._matrix(vocab_indices[block])
            for block in _block_slices(len(vocab_indices))
        )
        return shared_counts / np.outer(
            np.sqrt(np.maximum(ngram_counts, 1)), self.norms
        )

    def own_kernel(self) -> np.ndarray:
        return sum(matrix.T @ matrix for matrix in self._matrices()) / np.outer(
            self.norms, self.norms
        )

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                matrix @ (coefficients / self.norms[:, None])
                for matrix in self._matrices()
            ]
        )

    def _matrices(self) -> Iterator[np.ndarray]:
        return (self._matrix(block) for block in _block_slices(len(self.vocabulary)))

    def _matrix(self, vocab_indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(
            self._bits[vocab_indices], axis=1, count=len(self.norms)
        ).astype(np.float32)


def _balanced_sample(
    labelled: DataFrame, counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample evenly across languages, ranking each row by a uniform hash times its language's row count."""
    count_map = F.create_map(
        *(F.lit(value) for pair in counts.items() for value in pair)
    )
    row_hash = F.xxhash64("doc_id", "text")
    ranked = labelled.withColumn(
        "priority", (row_hash / 2.0**64 + 0.5) * count_map[F.col("lang")]
    )
    # About min(count, quota) rows per language have a priority below the quota, so no global sort is needed.
    quota, remaining = np.inf, sample_size
    for i, count in enumerate(sorted(counts.values())):
        if count * (len(counts) - i) > remaining:
            quota = remaining / (len(counts) - i)
            break
        remaining -= count
    sample = ranked.filter(F.col("priority") < quota).select("priority", "text", "lang")
    return materialize(
        sample.repartition(TRAINING_TASKS, "priority")
        .distinct()
        .sortWithinPartitions("priority")
    )


def _normal_equations(
    sample: DataFrame, basis: _Landmarks, languages: tuple[str, ...]
) -> np.ndarray:
    """Return ``[K'K | K'Y]``, where K is the examples-by-landmarks kernel matrix and Y holds the one-hot labels."""
    shape = (len(basis.norms), len(basis.norms) + len(languages))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            targets = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
                languages, object
            )
            for row_slice in arrays.iter_slices(batch["text"], max_rows=ROWS_PER_SLICE):
                kernel = basis.kernel(batch["text"][row_slice])
                total += kernel.T @ np.hstack([kernel, targets[row_slice]])
        yield pa.record_batch({"sums": [total.tobytes()]})

    partials = (
        sample.select("text", "lang")
        .coalesce(TRAINING_TASKS)
        .mapInArrow(compute_partial_sums, "sums binary")
        .collect()
    )
    return sum(np.frombuffer(row.sums).reshape(shape) for row in partials)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, n-gram hash) pairs. An n-gram spans at most one word and its boundary spaces."""
    codes, starts = arrays.code_points(texts)
    letters = np.pad(
        arrays.map_code_points(codes, arrays.lower_letter), (0, MAX_NGRAM_LENGTH)
    )
    size = len(codes) - 1
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << NGRAM_HASH_BITS, np.diff(starts)
    )
    is_letter = letters != 0
    hashes, keys = np.ones(size, np.uint32), []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + letters[offset : offset + size]
        ) * np.uint32(0x9E3779B1)
        if offset < 2:
            valid = is_letter[:size] | is_letter[offset : offset + size]
        else:
            valid = valid & is_letter[offset - 1 : offset - 1 + size]
        keys.append((row_bits | (hashes >> (32 - NGRAM_HASH_BITS)))[valid])
    pairs = arrays.distinct(np.concatenate(keys))
    return pairs >> NGRAM_HASH_BITS, pairs & (2**NGRAM_HASH_BITS - 1)


def _extract_ngram_lists(texts: pa.Array) -> pa.ListArray:
    rows, ngrams = _extract_ngrams(texts)
    offsets = arrays.lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ngrams.astype(np.int32))


def _ngram_presence_matrix(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a binary text-by-n-gram matrix, the vocabulary index of each column, and each text's n-gram count.

    The matrix has columns only for the vocabulary n-grams that occur in ``texts``.
    """
    rows, ngrams = _extract_ngrams(texts)
    distinct_ngrams = arrays.distinct(ngrams)
    vocab_indices = arrays.sorted_index_of(vocabulary, distinct_ngrams)
    # Out-of-vocabulary n-grams all map to an extra last column, which is dropped.
    ngram_to_column = np.empty(2**NGRAM_HASH_BITS, np.int32)
    ngram_to_column[distinct_ngrams] = np.where(
        vocab_indices >= 0, np.cumsum(vocab_indices >= 0) - 1, -1
    )
    vocab_indices = vocab_indices[vocab_indices >= 0]
    matrix = np.zeros((len(texts), len(vocab_indices) + 1), np.float32)
    matrix[rows, ngram_to_column[ngrams]] = 1
    return matrix[:, :-1], vocab_indices, np.bincount(rows, minlength=len(texts))


def _block_slices(size: int, block_size: int = 4096) -> list[slice]:
    return [
        slice(start, start + block_size) for start in range(0, max(size, 1), block_size)
    ]
