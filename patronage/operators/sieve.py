"""Split rows into possible key matches and definite non-matches using a Bloom filter, without shuffling them."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.workspace import materialize

# Bloom filter size in 64-bit words. Gives a false positive rate of about 2% with seven million keys.
FILTER_WORDS = 2**20
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup_df`` and rows whose key definitely is not.

    Rows with the same key always go to the same output. Key columns must have the same types in both DataFrames. The
    broadcast filter has at most ``FILTER_WORDS`` rows; more lookup keys only increase the false positive rate.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(
        F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY), F.lit(FILTER_WORDS)
    )
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = functools.reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return probed_df.filter(might_contain).drop(*bloom_df.columns), probed_df.filter(
        ~might_contain
    ).drop(*bloom_df.columns)
