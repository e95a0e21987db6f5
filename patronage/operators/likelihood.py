"""Distributed logistic loss: gradient and Hessian computation, and Newton minimisation.

Examples have a ``label`` of 0 or 1, a ``weight``, and ``features``: an MLlib vector, or a struct of ``indices`` and
``values``. Parameters are the intercept followed by one coefficient per feature (a ``slot`` in the schemas).

Two high-cardinality categorical columns give the Hessian an entry for nearly every example, so it is never built in
full. The driver collects its diagonal and a bounded core block, and executors compute Hessian-vector products on demand.

In a penalised fit, a feature can be owned by the one batch that holds all its examples. Its coefficient is then local
to that batch and is profiled out: every pass optimises it given the shared parameters, and the derivatives account
for that.
"""

import functools
import logging
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.operators.curvature import EPSILON, SparseHessian, top_k_mask
from patronage.sources.local import create_local_dataframe
from patronage.workspace import materialize

logger = logging.getLogger(__name__)

MAX_STEPS = 200
# The driver collects the full Hessian for up to this many parameters, and only a smaller block for wider models.
CORE_SIZE = 256
WIDE_CORE_SIZE = 128
# Finite substitute for the infinite maximum-likelihood log odds when only one class is present.
SATURATED_LOG_ODDS = 30.0
# A feature with more examples than this stays a shared parameter, so its rows can be spread over many tasks.
MAX_OWNED_ROWS = 50_000
# MLlib caches training data on the heap, at about 12 bytes per label and stored value, so it is skipped above this size.
MAX_CACHED_ENTRIES = 4_000_000

# Cheap MLlib iterations provide a warm start. Near the minimum, one Newton step does the work of dozens of them.
_MLLIB_ITERATIONS = 15
# Strict because an outlier masks the loss reduction available from other rows until its own prediction saturates.
_LOSS_TOLERANCE_PER_ROW = 1e-12
# In the tail of the logistic loss, a step achieves 1.26 times its predicted decrease but moves the log odds by only 1.
_TAIL_SURPLUS = 1.15
_TAIL_STRETCH = 6
# With a penalty of 1, every coefficient is within sqrt(2 * remaining loss reduction) of its optimum.
_LOSS_TOLERANCE_PER_PENALTY = 1e-5
# From zero coefficients, a full step overshoots for categories in which the minority class is common.
_COLD_START_STEP_LIMIT = 2.0
# The next Newton step corrects an inexact solve, so a tighter tolerance would waste passes over the data.
_CG_RESIDUAL_TOLERANCE = 1e-2
_MAX_CG_ITERATIONS = 100
# Newton's method converges quadratically, so the remaining error is about the square of this step size.
_LOCAL_STEP_TOLERANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-13
_CONFIDENT_LOG_ODDS = 20.0
_MAX_MARGIN_DECREASE = 3.0
_ROWS_PER_PRODUCT = 512
# Up to this average number of entry pairs per row, enumerating the pairs is faster than a dense matrix product.
_MAX_LISTED_PAIRS = 25
_MIN_ROWS_PER_TASK = 20_000
_MIN_PACKED_ROWS_PER_TASK = 150_000
_MAX_PACKED_ROWS_PER_TASK = 1_500_000
_MAX_ROWS_TO_REBALANCE_PER_CORE = 500_000
# Arrays of a packed batch. ``rows``, ``places`` and ``values`` are the COO design matrix, including the intercept.
_PACKED_DTYPES = {
    "signs": np.float64,
    "weights": np.float64,
    "rows": np.int32,
    "places": np.int32,
    "values": np.float64,
}
# The features a batch owns, their start offsets and penalties. Each one's rows run to the next offset or the batch end.
_PACKED_DTYPES |= {"owned": np.int32, "starts": np.int32, "penalties": np.float64}
# Sentinel index for the loss and gradient sums emitted alongside Hessian entries; also the owner of unowned examples.
_EXCLUDED_INDEX = -1


class ConvergenceError(ArithmeticError):
    """Raised when a fit does not converge within the iteration limit."""


class Derivatives(NamedTuple):
    loss: float
    gradient: np.ndarray
    curvature: SparseHessian


class NewtonResult(NamedTuple):
    parameters: np.ndarray
    curvature: SparseHessian


class PenalisedFit(NamedTuple):
    """Result of a penalised fit. ``weights`` has ``slot`` and ``weight`` columns; omitted slots have a weight of 0."""

    intercept: float | None
    weights: DataFrame


def fit_unpenalised(
    examples: DataFrame, num_features: int, balanced: bool = False
) -> np.ndarray:
    """Return the unpenalised maximum-likelihood parameters for materialized ``label`` and ``features`` columns.

    MLlib scales each feature by its standard deviation, so a few outliers can stop it far from the minimum. Every fit
    is therefore checked and refined with scale-invariant Newton steps. Large tables use Newton steps alone, which
    stream batches without caching them in memory. With ``balanced``, both classes get the same total weight. If either
    class is missing, the model is constant.
    """
    negatives, positives, num_entries, num_invalid = _summarize_examples(
        examples, num_features
    )
    if not (negatives and positives):
        logger.warning(
            "The examples do not have both outcomes, so the model is constant"
        )
        return np.append(
            SATURATED_LOG_ODDS * (bool(positives) - bool(negatives)),
            np.zeros(num_features),
        )
    if num_invalid:
        raise ValueError(
            f"{num_invalid} examples lack a label of 0 or 1, or a vector of {num_features} finite numbers"
        )
    half_total = (negatives + positives) / 2
    weight = (
        F.when(F.col("label") == 1, half_total / positives).otherwise(
            half_total / negatives
        )
        if balanced
        else F.lit(1.0)
    )
    weighted_df = _rebalance_partitions(
        examples.select("label", "features", weight.alias("weight")),
        negatives + positives,
    )
    # Curvature peaks at log odds of 0, so the first step cannot overshoot, as it can when starting from the base rate.
    parameters = np.zeros(1 + num_features)
    if num_entries <= MAX_CACHED_ENTRIES:
        warm_start = LogisticRegression(
            family="binomial", weightCol="weight", maxIter=_MLLIB_ITERATIONS
        ).fit(weighted_df)
        parameters = np.append(warm_start.intercept, warm_start.coefficients.toArray())
    return minimise_newton(
        parameters, weighted_df, _LOSS_TOLERANCE_PER_ROW * (negatives + positives)
    ).parameters


def fit_penalised(
    examples: DataFrame, num_features: int, penalty: float, indicators: range = range(0)
) -> PenalisedFit:
    """Minimise the loss of materialized ``examples`` plus an L2 term, ``penalty / 2`` times the squared coefficients.

    ``indicators`` are the one-hot indices of one categorical column: an example has at most one, with a value of 1.
    Their coefficients are fitted and kept on the executors, except those with more than ``MAX_OWNED_ROWS`` examples.
    The intercept is not penalised, so if either class is missing there is no minimum and the intercept is None.
    """
    if penalty <= 0:
        raise ValueError(f"A penalty has to be positive, not {penalty}")
    class_weights = (
        F.sum(F.when(F.col("label") == label, F.col("weight"))) for label in (0, 1)
    )
    num_rows, negative_weight, positive_weight = examples.agg(
        F.count("*"), *class_weights
    ).first()
    spark = examples.sparkSession
    schema = "slot int, weight double"
    if not (negative_weight and positive_weight):
        return PenalisedFit(None, create_local_dataframe(spark, [], schema))
    packed_df, shared_indices = _pack_by_indicator(
        examples, num_rows, num_features, indicators, penalty
    )
    size = len(shared_indices)
    read_batches = _make_batch_reader()
    start = np.append(math.log(positive_weight / negative_weight), np.zeros(size))
    ridge = SparseHessian.identity(size, penalty)
    prior = ridge.moved(1 + np.arange(size), 1 + size)
    tolerance = _LOSS_TOLERANCE_PER_PENALTY * penalty
    parameters = minimise_newton(
        start, packed_df, tolerance, prior, _COLD_START_STEP_LIMIT
    ).parameters

    def emit_local_coefs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read_batches(batches):
            yield pa.record_batch(
                {"slot": batch.owned, "weight": batch.settle(parameters)[1]}
            )

    shared_df = create_local_dataframe(
        spark, pd.DataFrame({"slot": shared_indices, "weight": parameters[1:]}), schema
    )
    return PenalisedFit(
        parameters[0], packed_df.mapInArrow(emit_local_coefs, schema).union(shared_df)
    )


def minimise_newton(
    start: np.ndarray,
    examples: DataFrame,
    tolerance: float,
    prior: SparseHessian | None = None,
    reach: float = np.inf,
) -> NewtonResult:
    """Take Newton steps from ``start`` until the predicted decrease in loss is below ``tolerance``.

    ``prior`` is the Hessian of a quadratic penalty centred on ``start``. The returned Hessian excludes it, and covers
    only what ``compute_derivatives`` returns for the mask from ``select_core_parameters``. Each step is clipped to
    ``reach`` per parameter, provided the clipped step is still a descent direction.
    """
    prior = prior or SparseHessian.identity(len(start), 0.0)
    examples = (
        _pack_batches(examples)
        if len(start) > CORE_SIZE and not _is_packed(examples)
        else examples
    )
    core_mask = select_core_parameters(examples, len(start))
    parameters, step, best_loss, predicted_decrease, step_scale = (
        start,
        np.zeros_like(start),
        np.inf,
        np.inf,
        1,
    )

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        return prior @ direction + hessian_vector_product(
            parameters, direction, examples
        )

    for _ in range(MAX_STEPS):
        candidate = parameters + step_scale * step
        derivatives = compute_derivatives(candidate, examples, core_mask)
        prior_gradient = prior @ (candidate - start)
        loss = derivatives.loss + (candidate - start) @ prior_gradient / 2
        if loss > best_loss * (1 + _ROUNDING_TOLERANCE) + tolerance:
            if step_scale == 1:
                step *= min(0.5, _max_safe_step_size(parameters, step, examples))
            step_scale = 1
            continue
        step_scale = (
            _TAIL_STRETCH
            if best_loss - loss > _TAIL_SURPLUS * predicted_decrease
            else 1
        )
        parameters, best_loss, gradient = (
            candidate,
            loss,
            derivatives.gradient + prior_gradient,
        )
        step = _solve_newton_step(
            gradient,
            prior + derivatives.curvature,
            core_mask,
            apply_hessian,
            _CG_RESIDUAL_TOLERANCE * tolerance,
        )
        if (predicted_decrease := -step @ gradient / 2) < tolerance:
            return NewtonResult(parameters, derivatives.curvature)
        if step.clip(-reach, reach) @ gradient < 0:
            step = step.clip(-reach, reach)
    raise ConvergenceError(f"The logistic fit has not settled after {MAX_STEPS} passes")


def compute_derivatives(
    parameters: np.ndarray, examples: DataFrame, core_mask: np.ndarray
) -> Derivatives:
    """Return the negative log likelihood of ``examples``, its gradient, and the Hessian's diagonal and core block.

    ``core_mask`` selects the parameters in the core block. Local coefficients add their penalty to the loss. Profiling
    them out also reduces the Hessian, but that Schur complement correction is applied only within the core block.
    """
    size = len(parameters)
    read_batches = _make_batch_reader()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gradient = np.zeros(size)
        diagonal = np.zeros(size)
        names = ["row", "column", "value"]
        core_indices = np.flatnonzero(core_mask)
        schur_correction = 0.0
        for batch in read_batches(batches):
            log_odds, local_coefs = batch.settle(parameters)
            negative_margins = batch.signs * log_odds
            error_prob = np.exp(-np.logaddexp(0, -negative_margins))
            hessian_weights = batch.weights * error_prob * (1 - error_prob)
            loss += (
                batch.weights @ np.logaddexp(0, negative_margins)
                + batch.penalties @ local_coefs**2 / 2
            )
            if len(batch.owned):
                schur_correction += batch.slack(core_mask, hessian_weights)
            batch.add_to(gradient, batch.weights * batch.signs * error_prob)
            if not core_mask.all():
                batch.add_to(diagonal, hessian_weights, power=2)
            entries = pa.table(
                list(
                    map(
                        np.concatenate,
                        zip(*batch.products(core_mask, hessian_weights), strict=True),
                    )
                ),
                names=names,
            )
            sums = entries.group_by(["row", "column"], use_threads=False).aggregate(
                [("value", "sum")]
            )
            yield from sums.select(["row", "column", "value_sum"]).rename_columns(
                names
            ).to_batches()
        if np.any(schur_correction):
            left, right = np.nonzero(schur_correction)
            yield pa.record_batch(
                [
                    core_indices[left],
                    core_indices[right],
                    -schur_correction[left, right],
                ],
                names=names,
            )
        grad_indices = np.flatnonzero(gradient)
        diag_indices = np.flatnonzero(diagonal * ~core_mask)
        yield pa.record_batch(
            [
                grad_indices,
                np.full(len(grad_indices), _EXCLUDED_INDEX),
                gradient[grad_indices],
            ],
            names=names,
        )
        yield pa.record_batch(
            [diag_indices, diag_indices, diagonal[diag_indices]], names=names
        )
        yield pa.record_batch(
            [[_EXCLUDED_INDEX], [_EXCLUDED_INDEX], [loss]], names=names
        )

    partial_sums_df = _unpack_vectors(examples).mapInArrow(
        aggregate_partition, "row bigint, column bigint, value double"
    )
    totals = partial_sums_df.groupBy("row", "column").agg(F.sum("value")).toArrow()
    rows, columns, values = (column.to_numpy() for column in totals.columns)
    is_gradient = (rows != _EXCLUDED_INDEX) & (columns == _EXCLUDED_INDEX)
    is_hessian = columns != _EXCLUDED_INDEX
    gradient = np.bincount(rows[is_gradient], values[is_gradient], size)
    hessian = SparseHessian.summed(
        size, rows[is_hessian], columns[is_hessian], values[is_hessian]
    )
    return Derivatives(values[rows == _EXCLUDED_INDEX].sum(), gradient, hessian)


def hessian_vector_product(
    parameters: np.ndarray, direction: np.ndarray, examples: DataFrame
) -> np.ndarray:
    """Multiply the Hessian at ``parameters`` by ``direction`` in one pass, without building the matrix."""

    def add_product(total: np.ndarray, batch) -> None:
        tail_prob = np.exp(-np.logaddexp(0, np.abs(batch.settle(parameters)[0])))
        hessian_weights = batch.weights * tail_prob * (1 - tail_prob)
        log_odds_deltas = batch.times(direction)
        correction = batch.per_owner(hessian_weights * log_odds_deltas) / (
            batch.per_owner(hessian_weights) + batch.penalties
        )
        batch.add_to(
            total, hessian_weights * (log_odds_deltas - batch.per_example(correction))
        )

    return _sum_over_batches(examples, len(parameters), add_product)


def select_core_parameters(examples: DataFrame, size: int) -> np.ndarray:
    """Return a mask of all parameters, or of the ``WIDE_CORE_SIZE`` most used if there are more than ``CORE_SIZE``."""
    if size <= CORE_SIZE:
        return np.ones(size, bool)
    return top_k_mask(
        _sum_over_batches(
            examples, size, lambda counts, batch: np.add.at(counts, batch.places, 1.0)
        ),
        WIDE_CORE_SIZE,
    )


def _summarize_examples(examples: DataFrame, num_features: int) -> Row:
    """Count negative examples, positive examples, entries (labels plus stored values) and invalid examples."""
    label = F.col("label")
    vector = F.unwrap_udt("features")
    values = vector["values"]
    # Spark sorts NaN above infinity, and only sparse vectors store their size.
    is_finite = (
        F.greatest(F.array_max(values), -F.array_min(values), F.lit(0.0)) < math.inf
    )
    is_valid = (
        label.isin(0, 1)
        & (F.coalesce(vector["size"], F.size(values)) == num_features)
        & is_finite
    )
    class_counts = (F.count_if(label == outcome) for outcome in (0, 1))
    return examples.agg(
        *class_counts, F.sum(1 + F.size(values)), F.count("*") - F.count_if(is_valid)
    ).first()


def _solve_newton_step(
    gradient: np.ndarray,
    partial_hessian: SparseHessian,
    core_mask: np.ndarray,
    matvec: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
) -> np.ndarray:
    """Solve the Newton equations by conjugate gradients, preconditioned with ``partial_hessian``.

    Each iteration calls ``matvec`` for one product with the full Hessian. If the core block covers every parameter,
    the system is solved directly instead.
    """
    if core_mask.all():
        return -partial_hessian.solve(gradient)
    core_block = partial_hessian.among(core_mask)
    diagonal = partial_hessian.diagonal()

    def precondition(residual: np.ndarray) -> np.ndarray:
        preconditioned = np.divide(
            residual, diagonal, out=np.zeros(len(residual)), where=diagonal > 0
        )
        preconditioned[core_mask] = core_block.solve(residual[core_mask])
        return preconditioned

    step, residual = np.zeros(len(gradient)), -gradient
    direction = precondition(residual)
    residual_norm_sq = residual @ direction
    tolerance = max(tolerance, _CG_RESIDUAL_TOLERANCE * residual_norm_sq)
    for _ in range(_MAX_CG_ITERATIONS):
        if residual_norm_sq <= tolerance:
            break
        hessian_product = matvec(direction)
        if direction @ hessian_product <= EPSILON * (diagonal @ direction**2):
            break
        step_size = residual_norm_sq / (direction @ hessian_product)
        step, residual = (
            step + step_size * direction,
            residual - step_size * hessian_product,
        )
        preconditioned = precondition(residual)
        previous_norm_sq = residual_norm_sq
        residual_norm_sq = residual @ preconditioned
        direction = preconditioned + residual_norm_sq / previous_norm_sq * direction
    return step


def _sum_over_batches(
    examples: DataFrame, size: int, accumulate: Callable
) -> np.ndarray:
    """Return per-parameter sums, where ``accumulate(total, batch)`` adds each batch's contribution in place."""
    read_batches = _make_batch_reader()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in read_batches(batches):
            accumulate(total, batch)
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_sums_df = _unpack_vectors(examples).mapInArrow(
        aggregate_partition, "place bigint, value double"
    )
    indices, values = (
        column.to_numpy()
        for column in partial_sums_df.groupBy("place").sum("value").toArrow().columns
    )
    return np.bincount(indices, values, size)


def _max_safe_step_size(
    parameters: np.ndarray, step: np.ndarray, examples: DataFrame
) -> float:
    """Return the largest fraction of ``step`` that leaves every margin either large or only slightly reduced.

    An outlier's prediction can be too saturated to affect the Hessian, yet a small step can still misclassify it badly.
    """
    read_batches = _make_batch_reader()

    def max_ratio_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in read_batches(batches):
            max_decrease = (
                np.maximum(
                    -batch.signs * batch.settle(parameters)[0] - _CONFIDENT_LOG_ODDS, 0
                )
                + _MAX_MARGIN_DECREASE
            )
            yield pa.record_batch(
                {"excess": [(batch.signs * batch.times(step) / max_decrease).max()]}
            )

    max_ratio = (
        _unpack_vectors(examples)
        .mapInArrow(max_ratio_per_batch, "excess double")
        .agg(F.max("excess"))
        .first()[0]
    )
    return 1 / max(1.0, max_ratio or 0.0)


def _pack_batches(
    examples: DataFrame, read_batches: Callable | None = None
) -> DataFrame:
    """Materialize each batch as one row of serialized arrays, which makes the many passes of a wide fit cheap."""
    examples, read_batches = (
        (examples, read_batches)
        if read_batches
        else (_unpack_vectors(examples), _make_batch_reader())
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read_batches(batches):
            yield pa.record_batch(
                {
                    name: [vars(batch)[name].astype(dtype).tobytes()]
                    for name, dtype in _PACKED_DTYPES.items()
                }
            )

    return materialize(
        examples.mapInArrow(
            pack, ", ".join(f"{name} binary" for name in _PACKED_DTYPES)
        )
    )


def _pack_by_indicator(
    examples: DataFrame, rows: int, num_features: int, indicators: range, penalty: float
) -> tuple[DataFrame, np.ndarray]:
    """Return packed batches that own the infrequent ``indicators``, and the indices of the remaining shared features."""
    unpacked_df = _unpack_vectors(examples)
    read_batches = _make_batch_reader()
    indicator = F.get(
        F.filter(
            "slots", lambda index: index.between(indicators.start, indicators.stop - 1)
        ),
        0,
    )
    counts_df = unpacked_df.groupBy(indicator.alias("slot")).count()
    hot_keys = sorted(
        row.slot
        for row in counts_df.dropna().where(F.col("count") > MAX_OWNED_ROWS).collect()
    )
    shared_indices = np.concatenate(
        [
            np.arange(indicators.start),
            hot_keys,
            np.arange(indicators.stop, num_features),
        ]
    ).astype(np.int32)

    def rebatch_by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            (batch,) = (
                pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
            )
            owners = batch["owner"].to_numpy()
            split_index = (
                len(batch)
                if owners[-1] == _EXCLUDED_INDEX
                else np.searchsorted(owners, owners[-1])
            )
            pending = [batch[split_index:]]
            yield batch[:split_index]
        yield from pending

    def read_with_owners(batches: Iterator[pa.RecordBatch]) -> Iterator:
        for record_batch in filter(len, rebatch_by_owner(batches)):
            (batch,), owners = (
                read_batches([record_batch]),
                record_batch["owner"].to_numpy(),
            )
            is_shared = (batch.places == 0) | (batch.places != owners[batch.rows] + 1)
            batch.rows, batch.values = batch.rows[is_shared], batch.values[is_shared]
            batch.places = np.searchsorted(shared_indices, batch.places[is_shared])
            batch.starts = np.flatnonzero(np.diff(owners, prepend=_EXCLUDED_INDEX))
            batch.owned, batch.penalties = owners[batch.starts], np.full(
                len(batch.starts), penalty
            )
            yield batch

    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(rows / num_cores / _MAX_PACKED_ROWS_PER_TASK)
    num_partitions = min(
        math.ceil(rows / _MIN_PACKED_ROWS_PER_TASK), num_cores * tasks_per_core
    )
    owner = F.coalesce(
        F.when(~indicator.isin(hot_keys), indicator), F.lit(_EXCLUDED_INDEX)
    )
    partition_key = F.when(
        F.col("owner") == _EXCLUDED_INDEX, F.xxhash64(*unpacked_df.columns)
    ).otherwise(F.col("owner"))
    partitioned_df = (
        unpacked_df.withColumn("owner", owner)
        .repartition(num_partitions, partition_key)
        .sortWithinPartitions("owner")
    )
    return _pack_batches(partitioned_df, read_with_owners), shared_indices


def _is_packed(examples: DataFrame) -> bool:
    return examples.columns == list(_PACKED_DTYPES)


def _unpack_vectors(examples: DataFrame) -> DataFrame:
    if _is_packed(examples):
        return examples
    is_struct = isinstance(examples.schema["features"].dataType, StructType)
    vector = F.col("features") if is_struct else F.unwrap_udt("features")
    sign = (1 - 2 * F.col("label")).cast("double")
    unpacked_df = examples.select(sign, "weight", vector["indices"], vector["values"])
    return unpacked_df.toDF("sign", "weight", "slots", "values")


def _make_batch_reader() -> Callable[[Iterator[pa.RecordBatch]], Iterator]:
    """Return an Arrow batch reader, defined locally so it is pickled by value and executors don't need this package."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator["Batch"]:
        for batch in batches:
            if batch.schema.names != list(_PACKED_DTYPES):
                yield from_vectors(batch)
                continue
            for row in range(len(batch)):
                yield Batch(
                    *(
                        np.frombuffer(batch[name][row].as_buffer(), dtype)
                        for name, dtype in _PACKED_DTYPES.items()
                    )
                )

    def from_vectors(batch: pa.RecordBatch) -> "Batch":
        values = batch["values"].flatten().to_numpy()
        lengths = batch["values"].value_lengths().to_numpy()
        rows = np.repeat(np.arange(len(batch)), lengths)
        # Dense vectors store no indices, since their values are already in feature order.
        indices = np.arange(len(values)) - (np.cumsum(lengths) - lengths)[rows]
        indices[batch["slots"].is_valid().to_numpy(zero_copy_only=False)[rows]] = (
            batch["slots"].flatten().to_numpy()
        )
        rows = rows[values != 0]
        indices = indices[values != 0]
        values = values[values != 0]
        row_offsets = np.searchsorted(rows, np.arange(len(batch)))
        rows = np.insert(rows, row_offsets, np.arange(len(batch)))
        columns = np.insert(indices + 1, row_offsets, 0)
        values = np.insert(values, row_offsets, 1.0)
        empty = np.zeros(0, int)
        return Batch(
            batch["sign"].to_numpy(),
            batch["weight"].to_numpy(),
            rows,
            columns,
            values,
            empty,
            empty,
            empty,
        )

    class Batch:
        def __init__(self, *arrays: np.ndarray):
            self.signs, self.weights, self.rows, self.places, self.values = arrays[:5]
            self.owned, self.starts, self.penalties = arrays[5:]

        @functools.cached_property
        def runs(self) -> np.ndarray:
            """The number of unowned examples, followed by the number of examples for each owned feature."""
            return np.diff(self.starts, prepend=0, append=len(self.signs))

        def times(self, vector: np.ndarray) -> np.ndarray:
            return np.bincount(self.rows, self.values * vector[self.places])

        def per_owner(self, values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, self.starts)

        def per_example(self, values: np.ndarray) -> np.ndarray:
            return np.repeat(np.append(0, values), self.runs)

        def settle(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return the examples' log odds and the optimal local coefficients given ``parameters``.

            Each coefficient takes independent Newton steps, clipped to half the distance to its bracketing bounds.
            """
            shared_log_odds = self.times(parameters)
            local_coefs = np.zeros(len(self.owned))
            if not len(local_coefs):
                return shared_log_odds, local_coefs
            upper = 4 * self.per_owner(self.weights) / self.penalties
            lower = -upper
            for _ in range(MAX_STEPS):
                centred_prob = np.tanh(
                    (shared_log_odds + self.per_example(local_coefs)) / 2
                )
                gradient = (
                    self.per_owner(self.weights * (centred_prob + self.signs)) / 2
                    + self.penalties * local_coefs
                )
                hessian_diagonal = (
                    self.per_owner(self.weights * (1 - centred_prob**2)) / 4
                    + self.penalties
                )
                lower = np.where(gradient < 0, local_coefs, lower)
                upper = np.where(gradient > 0, local_coefs, upper)
                step = np.clip(
                    -gradient / hessian_diagonal,
                    (lower - local_coefs) / 2,
                    (upper - local_coefs) / 2,
                )
                local_coefs = local_coefs + step
                if np.abs(step).max() < _LOCAL_STEP_TOLERANCE:
                    return shared_log_odds + self.per_example(local_coefs), local_coefs
            raise ArithmeticError(
                f"The weights of a batch have not settled after {MAX_STEPS} steps"
            )

        def slack(
            self, core_mask: np.ndarray, hessian_weights: np.ndarray
        ) -> np.ndarray:
            """Return the Schur complement term to subtract from the core block for profiling out local coefficients."""
            owners = self.per_example(1 + np.arange(len(self.owned)))
            core_size = core_mask.sum()
            in_core = core_mask[self.places]
            rows = self.rows[in_core]
            columns = np.searchsorted(np.flatnonzero(core_mask), self.places[in_core])
            sums = np.bincount(
                owners[rows] * core_size + columns,
                hessian_weights[rows] * self.values[in_core],
                len(self.runs) * core_size,
            )
            cross_block = sums.reshape(-1, core_size)[1:]
            return (
                cross_block.T / (self.per_owner(hessian_weights) + self.penalties)
            ) @ cross_block

        def add_to(
            self, total: np.ndarray, row_weights: np.ndarray, power: int = 1
        ) -> None:
            np.add.at(total, self.places, row_weights[self.rows] * self.values**power)

        def products(
            self, core_mask: np.ndarray, row_weights: np.ndarray
        ) -> Iterator[tuple[np.ndarray, ...]]:
            """Yield COO entries of the rows' weighted outer products in the core block, pairwise or in dense chunks."""
            rows, indices, values = (
                array[core_mask[self.places]]
                for array in (self.rows, self.places, self.values)
            )
            lengths = np.bincount(rows)
            if lengths @ lengths <= _MAX_LISTED_PAIRS * len(row_weights):
                left = np.repeat(np.arange(len(rows)), lengths[rows])
                right = (
                    np.arange(len(left))
                    + (np.cumsum(lengths)[rows] - np.cumsum(lengths[rows]))[left]
                )
                indices = indices.astype(np.int64)
                yield indices[left], indices[right], row_weights[rows[left]] * values[
                    left
                ] * values[right]
                return
            for offset in range(0, len(row_weights), _ROWS_PER_PRODUCT):
                chunk_weights = row_weights[offset : offset + _ROWS_PER_PRODUCT]
                chunk = slice(
                    *np.searchsorted(rows, [offset, offset + _ROWS_PER_PRODUCT])
                )
                active_indices, columns = np.unique(
                    indices[chunk].astype(np.int64), return_inverse=True
                )
                matrix = np.zeros((len(chunk_weights), len(active_indices)))
                matrix[rows[chunk] - offset, columns] = values[chunk]
                product = (matrix.T * chunk_weights) @ matrix
                left, right = np.nonzero(product)
                yield active_indices[left], active_indices[right], product[left, right]

    return read_batches


def _rebalance_partitions(examples: DataFrame, rows: int) -> DataFrame:
    """Coalesce a small table so each task justifies its startup cost. Large tables keep their partitioning."""
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    if rows > num_cores * _MAX_ROWS_TO_REBALANCE_PER_CORE:
        return examples
    return examples.coalesce(min(num_cores, math.ceil(rows / _MIN_ROWS_PER_TASK)))
