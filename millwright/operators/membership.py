"""Bloom filter membership tests that avoid shuffling the probed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.sources.scratch import materialize

CELLS = 1 << 19


def flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, key: str, flag: str, num_words: int = CELLS
) -> DataFrame:
    """Add a ``flag`` column that is true if ``key`` (null included) is in ``keys_df``, with a few false positives.

    ``key`` must have the same type in both inputs. Only a Bloom filter of at most ``num_words`` 64-bit words is
    broadcast, regardless of the number of keys. The false positive rate rises as the filter fills.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(num_words))
    bit1, bit2 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(key_hash, F.lit(n)))
        for n in (1, 2)
    )
    bitmask = bit1.bitwiseOR(bit2)
    bloom_df = materialize(
        keys_df.groupBy(word_index.alias("_cell")).agg(
            F.bit_or(bitmask).alias("_bits")
        ),
        "filter",
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("_cell"), "left")
    return probed_df.select(
        *df.columns, F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias(flag)
    )
