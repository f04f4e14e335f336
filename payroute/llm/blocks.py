"""Helpers for partitioning a corpus into blocks and cleaning up shuffle files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, pmod

from payroute.runtime import staged, with_options

# Bytes of text that a task loads into arrays at once: about a million words.
BLOCK_BYTES = 6 << 20
MIN_BLOCKS = 16

# Expressions for a row's identifying hash and its estimated size in a block.
ROW_HASH = "xxhash64(bigint(doc_id), binary(text))"
ROW_BYTES = "zeroifnull(length(binary(text))) + 16L"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a session that deletes shuffle files after each action instead of at garbage collection."""
    return with_options(df, {SHUFFLE_CLEANUP: "true"})


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across the cores, since its files may have too few row groups to use them all."""
    size_mb = (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) >> 20
    )
    n_partitions = min(size_mb, df.sparkSession.sparkContext.defaultParallelism)
    return (
        df.repartition(n_partitions, key)
        if size_mb <= 64 and len(df.inputFiles()) < n_partitions
        else df
    )


def with_stored_position(df: DataFrame, columns: list[str]) -> DataFrame | None:
    """Select ``columns`` and each row's zero-based ``position`` in the order Spark wrote the Parquet table.

    Spark assigns files to read tasks by size, so the write order can only be recovered from file names.
    Returns None unless ``df`` is read from such files and contains all of their rows.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.select(
            *columns,
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("row_index"),
        )
    except AnalysisException:
        return None
    # The window has only one row per file. Sort by length first, since a longer name has a larger part number.
    file_counts_df = indexed_df.groupBy("file").agg(
        expr("count(*) AS n_rows"), expr("max(row_index) AS last_index")
    )
    file_offsets_df = staged(
        file_counts_df.selectExpr(
            "*", "sum(n_rows) OVER (ORDER BY length(file), file) - n_rows AS first"
        )
    )
    if not file_offsets_df.where("n_rows != last_index + 1").isEmpty():
        return None
    return indexed_df.join(file_offsets_df, "file").selectExpr(
        *columns, "first + row_index AS position"
    )


class CorpusSize(NamedTuple):
    """Total corpus size in bytes, and the maximum bytes taken up by the duplicates of any single row."""

    n_bytes: int
    most_repeated: int

    @classmethod
    def of(cls, docs: DataFrame) -> CorpusSize:
        row_bytes = expr(f"max({ROW_BYTES}) AS once")
        total_bytes = expr(f"sum({ROW_BYTES}) AS in_all")
        return cls.of_distinct_rows(
            docs.groupBy(expr(ROW_HASH)).agg(row_bytes, total_bytes)
        )

    @classmethod
    def of_distinct_rows(cls, sizes_df: DataFrame) -> CorpusSize:
        """Aggregate the byte sizes of distinct rows: ``once`` for a single copy and ``in_all`` for all copies."""
        return cls(
            *sizes_df.selectExpr(
                "zeroifnull(sum(in_all))", "zeroifnull(max(in_all - once))"
            ).first()
        )


def count_blocks(n_bytes: int, block_bytes: int) -> int:
    return max(MIN_BLOCKS, -(-n_bytes // block_bytes))


def partition_into_blocks(
    docs: DataFrame, block_bytes: int, corpus_size: CorpusSize | None = None
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``doc_id``, ``text`` (binary), ``copies`` and ``block``, and the number of blocks.

    Blocks are assigned by hashing id and text, so they are deterministic and not skewed by large sources or
    duplicate texts. Only identical rows can skew a block; if they would, rows are deduplicated and counted.
    Omitting ``corpus_size`` costs an extra scan of ``docs``.
    """
    df = docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    n_bytes, max_duplicate_bytes = corpus_size or CorpusSize.of(df)
    n_blocks = count_blocks(n_bytes, block_bytes)
    if max_duplicate_bytes > block_bytes:
        counted_df = df.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    else:
        counted_df = df.selectExpr("*", "1L AS copies")
    return counted_df.withColumn("block", pmod(expr(ROW_HASH), lit(n_blocks))), n_blocks


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Exploding in two steps keeps the intermediate arrays small."""
    chunks_df = df.withColumn("first_copy", explode(expr("sequence(1, copies, 65536)")))
    exploded_df = chunks_df.withColumn(
        "copy", explode(expr("sequence(first_copy, least(first_copy + 65535, copies))"))
    )
    return exploded_df.drop("copies", "first_copy", "copy")
