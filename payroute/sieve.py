"""Prefilter a large table with a Bloom filter to reduce the shuffle in a selective join.

When the join keys are too large to broadcast, Spark shuffles both sides in full. A Bloom filter of the keys has a
bounded size, so it can always be broadcast. It has no false negatives, but an exact match must follow to remove false
positives. That step must not be a semi or anti join, because Spark would push it down below the filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

# Maximum number of 64-bit words (one per row) in the filter; must be a power of two. Each key sets bits in one word.
# The false positive rate is about 5% at ten million keys and approaches 100% with far more.
WORDS = 1 << 20
BITS_PER_KEY = 3


class PrefilterResult(NamedTuple):
    """Candidate matches (``may_match``) and definite non-matches (``others``)."""

    may_match: DataFrame
    others: DataFrame


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> PrefilterResult:
    """Split ``df`` by whether each row may match ``keys`` on the ``on`` columns. Matching is null-safe."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_hash, {58 - 6 * k}) & 63))"
        for k in range(BITS_PER_KEY)
    )
    bloom_exprs = f"_hash & {WORDS - 1} AS _word", f"{' | '.join(bit_exprs)} AS _mask"

    def with_bloom_mask(input_df: DataFrame) -> DataFrame:
        key_columns = (col(name).cast(df.schema[name].dataType) for name in on)
        return input_df.withColumn("_hash", xxhash64(*key_columns)).selectExpr(
            "*", *bloom_exprs
        )

    bloom_filter = (
        with_bloom_mask(keys).groupBy("_word").agg(expr("bit_or(_mask) AS _bits"))
    )
    joined = with_bloom_mask(df).join(broadcast(bloom_filter), "_word", "left")
    may_match = expr("(_bits & _mask) <=> _mask")
    return PrefilterResult(
        joined.where(may_match).select(*df.columns),
        joined.where(~may_match).select(*df.columns),
    )
