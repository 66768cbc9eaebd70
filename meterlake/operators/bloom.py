"""A Bloom filter in SQL, to keep rows that can match nothing out of a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is broadcast as its non-empty 64-bit words, so it never has more rows than this. That
# suits up to ten million keys. Beyond them it lets more rows through, and still loses none.
BLOOM_FILTER_WORDS = 1 << 20


def flag_possible_matches(
    rows: DataFrame, others: DataFrame, key: Sequence[Column | str], flag: str
) -> DataFrame:
    """Add a flag that is true wherever one of the ``others`` has the same key, and seldom else.

    Null equals null.
    """
    digest = F.xxhash64(*key)
    word = F.pmod(digest, F.lit(BLOOM_FILTER_WORDS))
    first, second, third = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(digest, F.lit(probe))
        )
        for probe in range(3)
    )
    bits = first.bitwiseOR(second).bitwiseOR(third)
    words = others.groupBy(word.alias("bloom_word")).agg(
        F.bit_or(bits).alias("bloom_bits")
    )
    return (
        rows.join(F.broadcast(words), word == F.col("bloom_word"), "left")
        .withColumn(flag, F.col("bloom_bits").bitwiseAND(bits).eqNullSafe(bits))
        .drop("bloom_word", "bloom_bits")
    )
