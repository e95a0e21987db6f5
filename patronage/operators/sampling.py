"""Deterministic sampling and splitting based only on a hash of the row key and a seed.

Spark's ``sample`` and ``randomSplit`` depend on partitioning, even when seeded. These functions select the
same rows from the same table across runs, retries and file layouts.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.ranking import top_n_per_group

DEFAULT_SEED = 42
TRAIN_TEST_WEIGHTS = {"train": 0.75, "test": 0.25}

_HEX_DIGITS = 12


def sample(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``, independently of any split that uses the same seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies between 0 and 1, not at {fraction}")
    return df.filter(_is_below(_draw(key, f"sample-{seed}"), fraction))


def sample_per_group(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str],
    sample_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``sample_size`` rows from each group, keeping all rows of smaller groups."""
    hashed_df = df.withColumn("_draw", _draw(key, f"sample-{seed}"))
    return top_n_per_group(
        hashed_df, group_cols, [F.col("_draw"), F.col(key)], sample_size
    ).drop("_draw", "position")


def assign_split[T](
    key: str, weights: Mapping[T, float] = TRAIN_TEST_WEIGHTS, seed: int = DEFAULT_SEED
) -> Column:
    """Return the name of each row's split, assigned with probability proportional to the split's weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(f"Weights cannot be negative or all zero: {dict(weights)}")
    *leading_names, last_name = weights
    key_hash = _draw(key, seed)
    split_name = F.lit(last_name)
    for name, bound in reversed(
        list(zip(leading_names, itertools.accumulate(weights.values()), strict=False))
    ):
        split_name = F.when(_is_below(key_hash, bound / total), name).otherwise(
            split_name
        )
    return split_name


def split(
    df: DataFrame,
    key: str,
    weights: Mapping[str, float] = TRAIN_TEST_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Divide ``df`` into named, disjoint splits that cover every row and keep all columns."""
    split_name = assign_split(key, weights, seed)
    return {name: df.filter(split_name == name) for name in weights}


def assign_fold(key: str, num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each row a fold from 0 to ``num_folds - 1``. With four folds, the last is the default test split."""
    return assign_split(key, dict.fromkeys(range(num_folds), 1), seed)


def _draw(key: str, seed: int | str) -> Column:
    """Return the MD5 hash of ``<seed>:<key>``, whose hex digits represent a fraction between 0 and 1."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))


def _is_below(key_hash: Column, fraction: float) -> Column:
    return (
        key_hash < f"{int(fraction * 16**_HEX_DIGITS):0{_HEX_DIGITS}x}"
        if fraction < 1
        else F.lit(True)
    )
