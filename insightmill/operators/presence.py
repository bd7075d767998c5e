"""A Bloom filter stored as a table, so it can be built and probed with ordinary aggregates and joins.

The filter is register-blocked (Putze, Sanders and Singler, 2007): all the bits of a key fall in one
64-bit word. Each row is `(word_no, bits)`, so no single node needs to hold the whole filter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from insightmill.functions.text import quoted
from insightmill.operators.execution import Sized
from insightmill.operators.joins import join_many_to_one

# Two bytes per key, for a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5


def get_bloom_word_count(key_count: int) -> int:
    """Return the number of 64-bit words a filter needs for up to `key_count` keys."""
    return key_count // KEYS_PER_WORD + 1


def build_bloom_filter(df: DataFrame, key: Sequence[str], num_words: int) -> DataFrame:
    """Build a Bloom filter from the keys in `df`. Duplicate keys have no effect."""
    return (
        _add_word_and_mask(df, key, num_words)
        .groupBy("word_no")
        .agg(bit_or("_mask").alias("bits"))
    )


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame | Sized, key: Sequence[str], num_words: int
) -> DataFrame:
    """Add `maybe_present`, which is false only for keys that are definitely not in the filter."""
    joined_df = join_many_to_one(
        _add_word_and_mask(df, key, num_words), bloom_filter, ["word_no"], "left"
    )
    return joined_df.selectExpr(
        *map(quoted, df.columns), "(bits & _mask) <=> _mask AS maybe_present"
    )


def _add_word_and_mask(df: DataFrame, key: Sequence[str], num_words: int) -> DataFrame:
    key_cols = ", ".join(map(quoted, key))
    # shiftleft uses only the low six bits of the shift amount.
    bit_exprs = (
        f"shiftleft(1L, shiftright(hash({key_cols}), {6 * i}))"
        for i in range(BITS_PER_KEY)
    )
    return df.selectExpr(
        "*",
        f"pmod(xxhash64({key_cols}), {num_words:d}) AS word_no",
        f"{' | '.join(bit_exprs)} AS _mask",
    )
