"""A size-bounded Bloom filter that lets most rows skip the shuffle in a selective join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Maximum size of the broadcast filter in 64-bit words. Beyond its capacity, the false positive rate increases.
MAX_BLOOM_WORDS = 1 << 21

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_col: str, max_words: int = MAX_BLOOM_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys`` and rows whose key definitely is not.

    Each row appears in exactly one output. Null is treated as a regular key value, and ``key_col`` must have the same
    type on both sides.
    """
    n_words = min(keys.count() // _KEYS_PER_WORD + 1, max_words)
    key_hash = xxhash64(key_col)
    slot = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
    bit_positions = [
        (shiftrightunsigned(key_hash, 6 * i) % 64).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, bit_positions))
    bloom_filter = keys.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_word"))
    joined = df.withColumn("_slot", slot).join(broadcast(bloom_filter), "_slot", "left")
    might_contain = col("_word").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_contain).drop("_slot", "_word"), joined.filter(
        ~might_contain
    ).drop("_slot", "_word")


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place)
