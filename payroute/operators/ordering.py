"""Running totals, ranks and row numbers over groups too large for one task.

A plain window sorts each group in a single task. These operators split the sort key into ranges,
process each range independently, and add the cumulative offset of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from payroute.runtime import get_shuffle_partitions, staged

# Materializes a DataFrame and returns one that reads the stored result.
Materializer = Callable[[DataFrame], DataFrame]


def add_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str], store: Materializer = staged
) -> DataFrame:
    """Range-partition by ``order_by``, adding the partition ID ``slice`` and ``serial``, consecutive per partition.

    The input partition ID is the last range key, so even large runs of identical rows are split. Such rows
    compress to almost nothing, so the partition count is explicit to stop Spark from coalescing them.
    Spark resamples range bounds on every evaluation; materializing fixes them for all consumers.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = df.withColumn("slice", spark_partition_id()).repartitionByRange(
        n_partitions, *order_by, "slice"
    )
    numbered = partitioned.sortWithinPartitions(*order_by).withColumns(
        {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    return store(numbered)


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
    store: Materializer = staged,
) -> DataFrame:
    """Prepend a column of consecutive, zero-based row numbers ordered by ``order_by``.

    Numbering restarts for each group of ``by``. The grouping columns must not contain nulls.
    """
    partitioned = add_range_partitions(df, [*by, *order_by], store)
    sizes = partitioned.groupBy(*by, "slice").agg(
        expr("count(*) AS size"), expr("max(serial) + 1 AS end_serial")
    )
    offset = F.sum("size").over(Window.partitionBy(*by).orderBy("slice")) - col(
        "end_serial"
    )
    offsets = sizes.select(*by, "slice", offset.alias("shift"))
    # Without groups there is one offset per partition regardless of table size, so broadcasting is safe.
    with_offsets = partitioned.join(
        offsets if by else broadcast(offsets), [*by, "slice"]
    )
    return with_offsets.selectExpr(f"serial + shift AS {output_col}", *df.columns)


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    bucket: Column,
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_below`` and ``<weight>_total`` for each of ``weights``, within groups of ``by``.

    ``df`` must have one row per group and ``order_by`` value; ``<weight>_below`` sums the rows with a smaller value.
    ``bucket`` must be non-decreasing in ``order_by``. Each window partition holds either a single bucket
    of a group or one summary row for each of its buckets.
    """
    bucketed = df.withColumn(
        "_stretch", struct(struct(*by).alias("group"), bucket.alias("position"))
    )
    group_window = Window.partitionBy("_stretch.group")
    preceding_buckets = group_window.orderBy("_stretch.position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_stretch")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    bucket_totals = bucketed.groupBy("_stretch").agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    offsets = bucket_totals.select(
        "_stretch",
        *(
            zeroifnull(F.sum(weight).over(preceding_buckets)).alias(f"{weight}_below")
            for weight in weights
        ),
        *(
            F.sum(weight).over(group_window).alias(f"{weight}_total")
            for weight in weights
        ),
    )
    running_totals = {
        f"{weight}_below": col(f"{weight}_below")
        + zeroifnull(F.sum(weight).over(preceding_rows))
        for weight in weights
    }
    return (
        bucketed.join(offsets, "_stretch").withColumns(running_totals).drop("_stretch")
    )


def log_scale_bucket(value: str) -> Column:
    """Return a log-scale bucket index. Buckets are about 0.001 wide near zero and 0.1% of the value far from zero."""
    return expr(f"floor(sign(double({value})) * log1p(abs(double({value}))) * 1000)")
