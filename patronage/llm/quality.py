"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al. 2013).

Each word yields two tokens: its lowercase form and its word shape, such as ``Aa,`` or ``A!``, flagged if the word
repeats the previous one. Shape features let the model detect low-quality text made of unseen words. A feature's value
is the square root of its relative frequency among the text's n-grams, so the L2 norm is at most 1 and length alone is
not penalised. The intercept is fixed at the log odds of the labels, so an uninformative text scores the base rate.

Each task trains on its own shard of the examples, and the shard states are averaged after every epoch (iterative
parameter mixing, McDonald et al. 2010). Examples are never collected to the driver. Later updates need only the
optimizer state, so a saved ``QualityLearner`` can train incrementally on new labels without rereading the old ones.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm import arrays
from patronage.llm.tables import labelled_sample
from patronage.sources.versions import Version

THRESHOLD = 0.7
MAX_EXAMPLES = 40_000
EXAMPLES_PER_SHARD = 5000
EPOCHS = 3
# Every text gets PADDING_COUNT padding n-grams in a zero-valued slot, so very short texts give only weak evidence.
PADDING, PADDING_COUNT = 0, 20
# Long texts are processed in chunks of about this many characters to bound task memory. Counts are unaffected.
STRETCH_LENGTH = arrays.SLICE_BYTES


class SparseRows(NamedTuple):
    """A CSR matrix: row ``r`` has the ``slots`` (feature indices) and ``values`` at ``starts[r]:starts[r + 1]``."""

    starts: np.ndarray
    slots: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes word n-grams of length 1 to ``order`` into ``2 ** bits`` feature slots."""

    order: int = 2
    bits: int = 18

    @property
    def size(self) -> int:
        return 1 << self.bits

    def encode(self, texts: pa.Array) -> SparseRows:
        """Encode a slice from ``arrays.iter_slices`` as one sparse row per text. A long text is in its own slice."""
        if len(texts) == 1:
            keys, counts = self._count_in_stretches(
                texts.cast(pa.large_binary())[0].as_py() or b""
            )
        else:
            keys, counts = np.unique(self._cells(texts), return_counts=True)
        rows = keys >> self.bits
        slots = keys & (self.size - 1)
        values = np.sqrt(counts / np.bincount(rows, counts)[rows]) * (slots != PADDING)
        return SparseRows(
            np.searchsorted(rows, np.arange(len(texts) + 1)), slots, values
        )

    def _count_in_stretches(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Count n-grams in overlapping chunks, subtracting those of the overlap to avoid double counting."""
        counts = np.zeros(self.size, np.int64)
        overlap = ""
        counts[PADDING] = PADDING_COUNT
        for chunk in re.finditer(
            rf"(?s).{{1,{STRETCH_LENGTH}}}\S*", text.decode(errors="replace")
        ):
            joined = f"{overlap} {chunk[0]}"
            np.add.at(counts, self._cells(pa.array([joined])), 1)
            np.subtract.at(counts, self._cells(pa.array([overlap])), 1)
            overlap = " ".join(joined.rsplit(maxsplit=self.order)[-self.order :])
        slots = np.flatnonzero(counts)
        return slots, counts[slots]

    def _cells(self, texts: pa.Array) -> np.ndarray:
        """Return a packed key, ``text_index << bits | slot``, for every n-gram, including padding."""
        codes, text_starts = arrays.code_points(texts)
        words = arrays.WordSpans(
            arrays.map_code_points(codes, _lowercase_symbol), text_starts
        )
        word_hashes = words.hashes()
        text_indices = np.repeat(np.arange(len(texts)), words.per_text)
        is_repeat = np.zeros(len(text_indices), bool)
        is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
            text_indices[1:] == text_indices[:-1]
        )
        keys = [np.arange(len(texts)) << self.bits | PADDING] * PADDING_COUNT
        for tokens in (word_hashes, ~_shape_hashes(codes) + is_repeat):
            ngrams = tokens
            for offset in range(self.order):
                rows = text_indices[offset:]
                slots = 1 + (arrays.splitmix64(ngrams) % np.uint64(self.size - 1)).view(
                    np.int64
                )
                keys.append(
                    (rows << self.bits | slots)[rows == text_indices[: len(rows)]]
                )
                ngrams = arrays.splitmix64(ngrams[:-1]) + tokens[offset + 1 :]
        return np.concatenate(keys)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with per-slot learning rates ``alpha / (beta + sqrt(n))`` and ``l1`` and ``l2`` regularisation.

    The state array has two rows: each slot's adjusted sum of gradients ``z``, and its sum of squared gradients ``n``.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.1

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights in closed form. A weight is exactly 0 wherever ``|z| <= l1``."""
        z, n = state
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, rows: SparseRows, labels: np.ndarray, intercept: float
    ) -> None:
        """Update ``state`` in place, one row at a time."""
        for start, stop, label in zip(
            rows.starts[:-1], rows.starts[1:], labels, strict=True
        ):
            slots = rows.slots[start:stop]
            values = rows.values[start:stop]
            z, n = active_state = state.take(slots, axis=1)
            weights = self.weights(active_state)
            gradient = (arrays.sigmoid(intercept + weights @ values) - label) * values
            new_n = n + gradient * gradient
            state[0, slots] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            )
            state[1, slots] = new_n


@dataclass(frozen=True)
class QualityModel:
    hasher: NgramHasher
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.DoubleArray:
        rows = self.hasher.encode(texts)
        dot_products = np.add.reduceat(
            self.weights[rows.slots] * rows.values, rows.starts[:-1]
        )
        return pa.array(arrays.sigmoid(self.intercept + dot_products))


@dataclass(frozen=True)
class QualityLearner:
    """Incremental trainer holding the FTRL ``state`` and the counts of all ``examples`` and positive (``good``) ones."""

    hasher: NgramHasher
    ftrl: Ftrl
    state: np.ndarray
    examples: int = 0
    good: float = 0.0

    @classmethod
    def untrained(
        cls, hasher: NgramHasher = NgramHasher(), ftrl: Ftrl = Ftrl()
    ) -> Self:
        return cls(hasher, ftrl, np.zeros((2, hasher.size)))

    @property
    def intercept(self) -> float:
        return math.log((self.good + 1) / (self.examples - self.good + 1))

    def learn(
        self,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        examples_per_shard: int = EXAMPLES_PER_SHARD,
        epochs: int = EPOCHS,
    ) -> Self:
        """Return a new learner further trained on ``labels`` (see ``fit_quality_model``). This one is unchanged."""
        sample = labelled_sample(
            documents, labels, "quality", max_examples, examples_per_shard
        )
        sample_size, positives = sample.agg(
            F.count("*"), F.coalesce(F.sum("label"), F.lit(0))
        ).first()
        updated = replace(
            self, examples=self.examples + sample_size, good=self.good + positives
        )
        state = self.state
        for _ in range(epochs):
            state = state + _mean_state_update(
                sample, state, updated.intercept, self.hasher, self.ftrl
            )
        return replace(updated, state=state)

    def model(self) -> QualityModel:
        return QualityModel(
            self.hasher,
            self.ftrl.weights(self.state).astype(np.float32),
            self.intercept,
        )

    def save(self, version: Version) -> None:
        """Write the non-zero slots to the ``state`` table, and the settings and counts to ``learner.json``."""
        slots = np.flatnonzero(self.state.any(axis=0))
        z, n = self.state[:, slots]
        version.write(
            "state",
            version.spark.createDataFrame(pa.table({"slot": slots, "z": z, "n": n})),
        )
        settings = {"hasher": asdict(self.hasher), "ftrl": asdict(self.ftrl)}
        version.write_json(
            "learner", settings | {"examples": self.examples, "good": self.good}
        )

    @classmethod
    def load(cls, version: Version) -> Self:
        metadata = version.read_json("learner")
        learner = cls.untrained(
            NgramHasher(**metadata["hasher"]), Ftrl(**metadata["ftrl"])
        )
        slots, z, n = (
            column.to_numpy() for column in version.read("state").toArrow().columns
        )
        learner.state[:, slots] = z, n
        return replace(learner, examples=metadata["examples"], good=metadata["good"])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    examples_per_shard: int = EXAMPLES_PER_SHARD,
    epochs: int = EPOCHS,
    hasher: NgramHasher = NgramHasher(),
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Fit ``labels.quality`` on the full text of at most ``max_examples`` documents, sampled by hash of doc_id.

    Null ids and labels other than 0 and 1 are ignored. Identical texts are deduplicated and their labels averaged. The
    model does not depend on input partitioning. With no training examples it scores every text 0.5.
    """
    learner = QualityLearner.untrained(hasher, ftrl)
    return learner.learn(
        documents, labels, max_examples, examples_per_shard, epochs
    ).model()


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Only ``text`` is read, and it is never truncated. Null and empty texts score the base rate of the labels. Duplicate
    rows get the same score, and empty input gives empty output.
    """
    scored = documents.withColumn("score", _score(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows for which ``score_quality`` predicts 1, without adding columns."""
    return documents.filter(_score(model) >= threshold)


def _score(model: QualityModel) -> Column:
    return arrays.make_text_udf(model.score, "double")("text")


def _mean_state_update(
    sample: DataFrame,
    start: np.ndarray,
    intercept: float,
    hasher: NgramHasher,
    ftrl: Ftrl,
) -> np.ndarray:
    """Train one epoch from the state ``start`` and return the mean state delta, weighted by shard size."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, num_examples = start.copy(), 0
        for batch in batches:
            num_examples += len(batch)
            for row_slice in arrays.iter_slices(batch["text"]):
                ftrl.learn(
                    state,
                    hasher.encode(batch["text"][row_slice]),
                    batch["label"][row_slice].to_numpy(),
                    intercept,
                )
        slots = np.union1d(np.flatnonzero(state[1] != start[1]), [PADDING])
        z, n = num_examples * (state - start)[:, slots]
        yield pa.record_batch(
            {
                "slot": slots,
                "z": z,
                "n": n,
                "examples": num_examples * (slots == PADDING),
            }
        )

    shard_deltas = sample.mapInArrow(
        train_shard, "slot long, z double, n double, examples long"
    )
    totals = shard_deltas.groupBy("slot").sum("z", "n", "examples").toArrow()
    slots, z, n, example_counts = (column.to_numpy() for column in totals.columns)
    delta = np.zeros_like(start)
    delta[:, slots] = z, n
    return delta / max(example_counts.sum(), 1)


def _shape_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash each word's shape: its sequence of character classes, with consecutive repeats collapsed."""
    char_classes = arrays.map_code_points(codes, _char_class)
    shapes = char_classes[np.append(True, char_classes[1:] != char_classes[:-1])]
    return arrays.WordSpans(shapes, np.array([0, len(shapes)])).hashes()


def _lowercase_symbol(character: str) -> int:
    return 0 if character.isspace() else 1 + ord(character.lower()[0])


def _char_class(character: str) -> int:
    if character.isalpha():
        return 1 + ord("A" if character.isupper() else "a")
    return _lowercase_symbol("0" if character.isdigit() else character)
