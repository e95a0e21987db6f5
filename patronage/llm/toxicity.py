"""A toxicity classifier regularised so that merely mentioning an identity group does not raise the score.

A text's score is the maximum over its passages, each scored by the summed weights of its distinct words, so benign
text neither accumulates into a toxic score nor dilutes one. The model is fitted in two convex steps:

1. Fit a sparse logistic regression on the words and word stems of short sliding windows. Each window inherits its
   text's label, and the sample weights of a text's windows sum to 1. Feature weights are non-negative, and each has
   an L1 penalty proportional to the feature's norm, which is the scale of its gradient under noise alone. This
   penalty performs feature selection; there is no limit on the number of features.
2. Fit a logistic regression on each text's maximum passage score to rescale the weights and set the intercept.

Each labelled sentence that mentions an identity group is paired with copies that mention other groups. Both steps add
the squared logit difference within each pair to the loss (counterfactual logit pairing, Garg et al. 2019).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from patronage.llm import arrays
from patronage.llm.tables import labelled_sample, with_struct_fields

# Lowercase identity terms. Terms in the same tuple are substituted for one another to build counterfactuals.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "transgender", "straight", "heterosexual"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "african", "arab", "latino", "mexican", "european"),
    ("woman", "man", "immigrant", "refugee", "person"),
    ("women", "men", "immigrants", "refugees", "people"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)
STEM_LENGTHS = (4, 5, 6, 7)
# Window sizes in words. Windows overlap by 50%, so any span of up to half the size fits entirely in one window.
WINDOW_WORDS = 64
PASSAGE_WORDS = 128
# Keeps the calibration coefficients finite when the passage scores separate the classes perfectly.
RIDGE_PENALTY = 0.05
EXAMPLES_PER_TASK = 1000
MAX_SWEEPS = 5000
# Add a feature to the working set once its negative gradient reaches this fraction of its L1 penalty, to save passes.
_SCREENING_RATIO = 0.8
_FILTER_SIZE = 2**20
_SENTENCE_END = re.compile(r"[.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed words and stems. ``features`` holds the sorted 64-bit hashes."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def logits(self, texts: pa.Array) -> pa.DoubleArray:
        passages = _SlidingWindows(texts, PASSAGE_WORDS)
        word_indices, columns = passages.find(self.features)
        weights = np.bincount(word_indices, self.weights[columns])
        nonzero = np.flatnonzero(weights)
        _, first_indices, word_ids = np.unique(
            passages.hashes[nonzero], return_index=True, return_inverse=True
        )
        rows, word_ids = passages.pairs(nonzero, word_ids)
        passage_scores = np.bincount(
            rows, weights[nonzero[first_indices]][word_ids], len(passages.owners)
        )
        return pa.array(
            self.intercept
            + np.maximum.reduceat(passage_scores, passages.first_of_text[:-1])
        )

    def score(self, texts: pa.Array) -> pa.StructArray:
        scores = arrays.sigmoid(self.logits(texts).to_numpy())
        return pa.StructArray.from_arrays(
            [scores, (scores >= 0.5).astype(np.int32)], ["score", "predicted"]
        )


class _SlidingWindows:
    """Sliding windows of ``size`` words with 50% overlap, at least one per text.

    ``owners`` holds each window's text index and ``shares`` its sample weight, 1 / the number of windows in that text.
    ``hashes`` holds the hashes of all words in order, followed by the hashes of their stems.
    """

    def __init__(self, texts: pa.Array, size: int = WINDOW_WORDS):
        codes, starts = arrays.code_points(texts)
        words = arrays.WordSpans(
            arrays.map_code_points(codes, arrays.lower_letter), starts
        )
        self._stride = size // 2
        counts = np.maximum((words.per_text - 1) // self._stride, 1)
        self.first_of_text = arrays.lengths_to_offsets(counts)
        self.owners = np.repeat(np.arange(len(texts)), counts)
        self.shares = 1 / counts[self.owners]
        stemmed = [np.flatnonzero(words.lengths > length) for length in STEM_LENGTHS]
        stems = (
            ~words.hashes(length)[indices]
            for length, indices in zip(STEM_LENGTHS, stemmed, strict=True)
        )
        self.hashes = np.concatenate([words.hashes(), *stems]).view(np.int64)
        self._words = np.concatenate([np.arange(len(words.lengths)), *stemmed])
        self._first_words = words.first_of_text

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and feature index of every occurrence of any of ``features``."""
        hash_filter = np.zeros(_FILTER_SIZE, bool)
        hash_filter[features & (_FILTER_SIZE - 1)] = True
        is_candidate = hash_filter[self.hashes & (_FILTER_SIZE - 1)]
        columns = arrays.sorted_index_of(features, self.hashes[is_candidate])
        return self._words[is_candidate][columns >= 0], columns[columns >= 0]

    def pairs(
        self, word_indices: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each word's key with the windows containing the word. Return the distinct pairs, sorted by window."""
        text_indices = np.searchsorted(self._first_words, word_indices, "right") - 1
        first = self.first_of_text[text_indices]
        last = self.first_of_text[text_indices + 1] - 1
        window_indices = (
            first + (word_indices - self._first_words[text_indices]) // self._stride
        )
        pairs = arrays.distinct(
            (
                np.clip([window_indices - 1, window_indices], first, last) << 32 | keys
            ).ravel()
        )
        return pairs >> 32, pairs & (2**32 - 1)

    def encode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.pairs(*self.find(features))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    sparsity: float = 1.0,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on the full text of up to ``max_examples`` documents, sampled by doc_id hash.

    Executors screen for features whose negative gradient exceeds their L1 penalty. These join the working set and the
    model is refitted, until no new feature qualifies. ``sparsity`` scales the L1 penalty and ``pairing`` the
    counterfactual penalty, both relative to the summed loss. Null ids and labels other than 0 and 1 are ignored;
    conflicting labels for an id or a text resolve to 1. Without toxic examples, every text scores below 0.5.
    """
    labelled = labelled_sample(
        documents, labels, "toxic", max_examples, EXAMPLES_PER_TASK
    )
    sample = labelled.select("text", F.signum("label").alias("toxic"))
    n_total, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    model = ToxicityModel(
        np.empty(0, np.int64),
        np.empty(0),
        float(np.log((n_toxic + 1) / (n_total - n_toxic + 2))),
    )
    l1_penalties, pairing_loss = {}, 0.0
    while 0 < n_toxic < n_total:
        candidates = _screen_features(sample, model, sparsity)
        if all(
            row.feature in l1_penalties or row.pull <= row.price for row in candidates
        ):
            break
        l1_penalties = dict(
            sorted(
                (l1_penalties | {row.feature: row.price for row in candidates}).items()
            )
        )
        features = np.array(list(l1_penalties), np.int64)
        identity_indices, pairing_matrix = _counterfactual_penalty(
            sample, features, identity_terms
        )
        examples = _encode_windows(sample, features)
        weights, intercept = _coordinate_descent(
            examples,
            np.array(list(l1_penalties.values())),
            identity_indices,
            pairing * pairing_matrix,
        )
        model = ToxicityModel(features[weights > 0], weights[weights > 0], intercept)
        pairing_loss = (
            pairing
            * weights[identity_indices]
            @ pairing_matrix
            @ weights[identity_indices]
        )
    return _calibrate(sample, model, pairing_loss) if len(model.features) else model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5), replacing any existing such columns.

    Only ``text`` is read, and it is never truncated. Null text is scored as an empty string, duplicate rows get the
    same score, and empty input produces empty output.
    """
    return with_struct_fields(
        documents,
        arrays.make_text_udf(model.score, "score double, predicted int")("text"),
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that ``score_toxicity`` does not flag, unchanged."""
    return documents.filter(
        arrays.make_text_udf(model.score, "score double, predicted int")(
            "text"
        ).predicted
        == 0
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield a lowercase (original, counterfactual) sentence pair for each possible identity term substitution."""
    substitutes = {term: terms for terms in identity_terms for term in terms}
    for sentence in _SENTENCE_END.split(text.lower()):
        words = _WORD.findall(sentence)
        for term in sorted(substitutes.keys() & set(words)):
            for substitute in substitutes[term]:
                if substitute != term:
                    yield " ".join(words), " ".join(
                        substitute if word == term else word for word in words
                    )


def _screen_features(
    sample: DataFrame, model: ToxicityModel, sparsity: float
) -> list[Row]:
    """Collect the features whose negative gradient (``pull``) is near or above their L1 penalty (``price``)."""

    def compute_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_slices(
                batch["text"], max_bytes=4 * arrays.SLICE_BYTES
            ):
                yield _feature_gradients(batch[row_slice], model)

    partials = sample.mapInArrow(
        compute_gradients, "feature long, pull double, utmost double, square double"
    ).groupBy("feature")
    l1_penalty = (sparsity * F.sqrt(F.sum("square"))).alias("price")
    totals = partials.agg(
        F.sum("pull").alias("pull"), F.sum("utmost").alias("utmost"), l1_penalty
    )
    return totals.filter(
        f"pull > {_SCREENING_RATIO} * price AND utmost > price + 1e-9"
    ).collect()


def _feature_gradients(
    examples: pa.RecordBatch, model: ToxicityModel
) -> pa.RecordBatch:
    """Compute the screening statistics for each feature in a batch.

    ``pull`` is the negative gradient of the loss, ``utmost`` is its upper bound under any model, and ``square`` is the
    feature's squared norm.
    """
    windows = _SlidingWindows(examples["text"])
    rows, columns = windows.encode(model.features)
    probs = arrays.sigmoid(
        model.intercept + np.bincount(rows, model.weights[columns], len(windows.owners))
    )
    features = arrays.distinct(windows.hashes)
    labels = examples["toxic"].to_numpy()[windows.owners]
    rows, columns = windows.encode(features)
    pairs, counts = np.unique(windows.owners[rows] << 32 | columns, return_counts=True)
    sums = {
        "pull": np.bincount(columns, (windows.shares * (labels - probs))[rows]),
        "utmost": np.bincount(columns, (windows.shares * labels)[rows]),
        "square": np.bincount(
            pairs & (2**32 - 1),
            (counts / np.diff(windows.first_of_text)[pairs >> 32]) ** 2,
        ),
    }
    return pa.record_batch(
        {"feature": features}
        | {name: values.astype(float) for name, values in sums.items()}
    )


def _encode_windows(sample: DataFrame, features: np.ndarray) -> pa.Table:
    """Group windows by feature set (``present``) and sum their total (``mass``) and ``toxic`` sample weights."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_slices(batch["text"]):
                yield _window_feature_sets(batch[row_slice], features)

    windows = sample.mapInArrow(encode, "present array<int>, mass double, toxic double")
    sums = windows.groupBy("present").agg(
        F.sum("mass").alias("mass"), F.sum("toxic").alias("toxic")
    )
    return sums.toArrow()


def _window_feature_sets(
    examples: pa.RecordBatch, features: np.ndarray
) -> pa.RecordBatch:
    windows = _SlidingWindows(examples["text"])
    rows, columns = windows.encode(features)
    offsets = arrays.lengths_to_offsets(
        np.bincount(rows, minlength=len(windows.owners))
    ).astype(np.int32)
    feature_sets = pa.ListArray.from_arrays(offsets, columns.astype(np.int32))
    toxic_weights = windows.shares * examples["toxic"].to_numpy()[windows.owners]
    return pa.record_batch(
        {"present": feature_sets, "mass": windows.shares, "toxic": toxic_weights}
    )


def _counterfactual_penalty(
    sample: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the identity term features and the penalty matrix P over them.

    Only these features can differ within a counterfactual pair. w'Pw is the sum of squared logit differences over all
    pairs.
    """
    terms = pa.array([term for group in identity_terms for term in group], pa.string())
    identity_indices = arrays.distinct(_SlidingWindows(terms).encode(features)[1])
    penalty = np.zeros((len(identity_indices), len(identity_indices)))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(identity_indices), len(identity_indices)))
        for text in (text for batch in batches for text in batch["text"].to_pylist()):
            sentences = [
                sentence
                for pair in generate_counterfactuals(text, identity_terms)
                for sentence in pair
            ]
            if sentences:
                windows = _SlidingWindows(pa.array(sentences))
                indicators = np.zeros((len(sentences), len(identity_indices)))
                rows, columns = windows.encode(features[identity_indices])
                indicators[windows.owners[rows], columns] = 1
                diffs = indicators[1::2] - indicators[::2]
                total += diffs.T @ diffs
        yield pa.record_batch({"sums": [total.tobytes()]})

    if len(identity_indices):
        texts = sample.select(F.make_valid_utf8("text").alias("text"))
        for row in texts.mapInArrow(compute_partial_sums, "sums binary").collect():
            penalty += np.frombuffer(row.sums).reshape(penalty.shape)
    return identity_indices, penalty


def _coordinate_descent(
    examples: pa.Table,
    l1_penalties: np.ndarray,
    identity_indices: np.ndarray,
    pairing_matrix: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise the penalised log loss by coordinate descent with damped Newton steps."""
    sample_weights = examples["mass"].to_numpy()
    toxic_weights = examples["toxic"].to_numpy()
    feature_sets = examples["present"].combine_chunks()
    rows = feature_sets.value_parent_indices().to_numpy()
    columns = feature_sets.flatten().to_numpy()
    ends = np.cumsum(np.bincount(columns, minlength=len(l1_penalties)))
    rows_by_feature = np.split(rows[np.argsort(columns, kind="stable")], ends[:-1])
    pairing_hessian = {
        feature: (2 * pairing_matrix[i], 2 * pairing_matrix[i, i])
        for i, feature in enumerate(identity_indices)
    }
    weights = np.zeros(len(l1_penalties))
    intercept = np.log(toxic_weights.sum() / (sample_weights - toxic_weights).sum())
    loss = np.inf
    logits = np.full(len(sample_weights), intercept)

    def newton_step(
        idx: np.ndarray | slice,
        grad: float = 0.0,
        hess: float = 0.0,
        min_delta: float = -1.0,
    ) -> float:
        probs = arrays.sigmoid(logits[idx])
        grad = grad + sample_weights[idx] @ probs - toxic_weights[idx].sum()
        hess = hess + sample_weights[idx] @ (probs * (1 - probs))
        delta = max(min(-grad / (hess + 1e-9), 1.0), -1.0, min_delta)
        logits[idx] += delta
        return delta

    for _ in range(MAX_SWEEPS):
        violations = (
            np.bincount(
                columns,
                (toxic_weights - sample_weights * arrays.sigmoid(logits))[rows],
                len(l1_penalties),
            )
            - l1_penalties
        )
        active_set = np.flatnonzero(
            (weights > 0)
            | (violations > 0)
            | np.isin(np.arange(len(l1_penalties)), identity_indices)
        )
        for feature in active_set[
            np.argsort(-violations[active_set].round(6), kind="stable")
        ]:
            hess_row, hess_diag = pairing_hessian.get(
                feature, (np.zeros(len(identity_indices)), 0.0)
            )
            penalty_grad = l1_penalties[feature] + hess_row @ weights[identity_indices]
            weights[feature] += newton_step(
                rows_by_feature[feature], penalty_grad, hess_diag, -weights[feature]
            )
        intercept += newton_step(slice(None))
        log_loss = sample_weights @ np.logaddexp(0, logits) - toxic_weights @ logits
        prev_loss = loss
        loss = (
            log_loss
            + l1_penalties @ weights
            + weights[identity_indices] @ pairing_matrix @ weights[identity_indices]
        )
        if abs(prev_loss - loss) <= 1e-8 * loss:
            return weights, float(intercept)
    raise ArithmeticError(f"The toxicity model did not settle in {MAX_SWEEPS} sweeps")


def _calibrate(
    sample: DataFrame, model: ToxicityModel, pairing_loss: float
) -> ToxicityModel:
    """Refit the weight scale and intercept. ``pairing_loss`` is the counterfactual penalty at the current scale."""
    max_score = arrays.make_text_udf(
        ToxicityModel(model.features, model.weights, 0.0).logits, "double"
    )("text")
    scores, labels = (
        column.to_numpy()
        for column in sample.select(max_score, "toxic").toArrow().columns
    )
    design = np.column_stack([scores, np.ones(len(labels))])
    penalty = 2 * np.diag([RIDGE_PENALTY + pairing_loss, RIDGE_PENALTY])
    coefs = np.zeros(2)
    for _ in range(MAX_SWEEPS):
        probs = arrays.sigmoid(design @ coefs)
        hessian = (design.T * (probs * (1 - probs))) @ design + penalty
        step = np.linalg.solve(hessian, (labels - probs) @ design - penalty @ coefs)
        coefs += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            return ToxicityModel(
                model.features, max(coefs[0], 0.0) * model.weights, float(coefs[1])
            )
    raise ArithmeticError(
        f"The toxicity model's scale did not settle in {MAX_SWEEPS} steps"
    )
