"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from payroute.runtime import StagedTable


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` has two id columns; direction, duplicates and self-loops are ignored. Each iteration shortcuts
    every node past its smallest neighbor and moves its other edges there (Liu and Tarjan, 2019), halving long
    paths. Each iteration stays staged until the next is written, and no task has to collect all of a node's edges.
    """
    staged_edges = _canonicalize_edges(edges_df)
    while True:
        current_edges_df = staged_edges.rows
        endpoints_df = current_edges_df.selectExpr(
            "inline(array(struct(high AS node, low), struct(low AS node, bigint(NULL) AS low)))"
        )
        not_converged = expr("count(low) > 0 AND count(*) > 1").alias("unsettled")
        parents = StagedTable(
            endpoints_df.groupBy("node")
            .agg(F.min("low").alias("root"), not_converged)
            .where("root IS NOT NULL")
        )
        if parents.rows.where("unsettled").isEmpty():
            staged_edges.discard()
            return parents.rows.select("node", "root")
        for endpoint in ("high", "low"):
            current_edges_df = current_edges_df.join(
                parents.rows.selectExpr(
                    f"node AS {endpoint}", f"root AS {endpoint}_parent"
                ),
                endpoint,
                "left",
            )
        next_edges = _canonicalize_edges(
            current_edges_df.selectExpr(
                "if(low = high_parent, high, high_parent)", "coalesce(low_parent, low)"
            )
        )
        parents.discard()
        staged_edges.discard()
        staged_edges = next_edges


def _canonicalize_edges(edges_df: DataFrame) -> StagedTable:
    non_loop_edges_df = edges_df.toDF("a", "b").where("a != b")
    return StagedTable(
        non_loop_edges_df.selectExpr(
            "bigint(greatest(a, b)) AS high", "bigint(least(a, b)) AS low"
        ).distinct()
    )
