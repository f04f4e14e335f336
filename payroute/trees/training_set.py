"""Pack training rows into blocks and cache them on the executors, since tree training scans them many times."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from payroute.functions.literals import sql_position
from payroute.runtime import cached, with_static_planning
from payroute.settings import DEFAULTS, Settings
from payroute.trees import blocks
from payroute.trees.blocks import BinBounds, Node
from payroute.trees.model import FULL_FIT_FOLD

# Number of bins used to screen a feature in the exact search. Affects speed only, not the fitted trees.
SCREENING_BINS = 128

# Every task emits its own set of counts, so tasks should be few and large.
ROWS_PER_TASK = 50_000_000


class OutcomeCounts(NamedTuple):
    failures: int
    successes: int

    @property
    def rows(self) -> int:
        return self.failures + self.successes

    @property
    def is_mixed(self) -> bool:
        return self.failures > 0 and self.successes > 0

    def without(self, other: OutcomeCounts) -> OutcomeCounts:
        return OutcomeCounts(
            self.failures - other.failures, self.successes - other.successes
        )


@dataclass(frozen=True)
class TrainingSet:
    """Packed training rows, with outcome counts per provider index and fold, and bin bounds per feature.

    If ``exact``, each even bin holds a single value and the odd bins hold the ranges in between.
    Otherwise the bin bounds are the only thresholds that trees may use.
    """

    spark: SparkSession
    packed: DataFrame
    providers: Sequence[str]
    tallies: dict[tuple[int, int], OutcomeCounts]
    bounds: BinBounds
    exact: bool
    settings: Settings

    @property
    def n_rows(self) -> int:
        return sum(counts.rows for counts in self.tallies.values())

    def root(self, psp: str, held_out_fold: int) -> Node:
        return Node(self.providers.index(psp), held_out_fold)

    def root_tally(self, node: Node) -> OutcomeCounts:
        """Return the outcome counts over all training rows of the tree that ``node`` belongs to."""
        fold_counts = [
            counts
            for (provider, fold), counts in self.tallies.items()
            if provider == node.provider and fold != node.held_out_fold
        ]
        return OutcomeCounts(
            sum(fold.failures for fold in fold_counts),
            sum(fold.successes for fold in fold_counts),
        )

    def can_train(self, psp: str) -> bool:
        counts = self.root_tally(self.root(psp, FULL_FIT_FOLD))
        return counts.is_mixed and counts.rows >= self.settings.min_training_rows

    def outcome_weights(self, node: Node) -> tuple[int, int]:
        """Return the (failure, success) class weights. To balance the classes, each is weighted by the other's count."""
        root_counts = self.root_tally(node)
        return (
            (root_counts.successes, root_counts.failures)
            if self.settings.balance_classes
            else (1, 1)
        )

    def count(
        self,
        count_fn: blocks.CountFunction,
        key_types: dict[str, str],
        partition_col: str,
        **kwargs,
    ) -> DataFrame:
        """Apply ``count_fn`` to all blocks and sum ``failures`` and ``successes`` by the columns in ``key_types``.

        Only the final sums, one row per key, are repartitioned by ``partition_col`` for downstream window functions.
        """
        ddl = (
            ", ".join(f"{name} {sql_type}" for name, sql_type in key_types.items())
            + ", failures bigint, successes bigint"
        )
        partial_counts = self.packed.mapInArrow(partial(count_fn, **kwargs), ddl)
        sum_exprs = expr("sum(failures) AS failures"), expr(
            "sum(successes) AS successes"
        )
        return (
            partial_counts.groupBy(*key_types)
            .agg(*sum_exprs)
            .repartition(partition_col)
        )


@contextmanager
def training_set(
    features: DataFrame,
    providers: Sequence[str],
    settings: Settings = DEFAULTS,
    fold: str = "0",
    max_thresholds: int | None = None,
) -> Iterator[TrainingSet]:
    """Yield a training set of the attempts for ``providers``, cached for the duration of the ``with`` block.

    ``fold`` is a SQL expression that assigns each row to a zero-based fold, which trees can hold out. With
    ``max_thresholds``, trees choose among that many quantiles per feature instead of all values.
    """
    training_rows = features.selectExpr(
        f"{sql_position('psp', providers)} AS provider",
        f"int({fold})",
        "success",
        *(f"double({name})" for name in settings.features),
    )
    with cached(
        training_rows.where("provider IS NOT NULL").mapInArrow(
            blocks.pack, blocks.BLOCK_DDL
        )
    ) as cached_blocks:
        block_counts = cached_blocks.selectExpr("provider", "inline(tallies)")
        fold_counts = (
            block_counts.groupBy("provider", "fold")
            .sum("failures", "successes")
            .collect()
        )
        outcome_counts = {
            (provider, fold_idx): OutcomeCounts(*outcomes)
            for provider, fold_idx, *outcomes in fold_counts
        }
        n_rows = sum(counts.rows for counts in outcome_counts.values())
        n_partitions = max(
            features.sparkSession.sparkContext.defaultParallelism,
            n_rows // ROWS_PER_TASK,
        )
        packed = with_static_planning(
            cached_blocks.drop("tallies").coalesce(n_partitions), n_partitions
        )
        # Each row is a whole block. At the default batch size, Python would hold much of a task's input in memory.
        packed.sparkSession.conf.set(
            "spark.sql.execution.arrow.maxRecordsPerBatch", "1"
        )
        bounds = _compute_bin_bounds(packed, len(settings.features), max_thresholds)
        exact = max_thresholds is None
        yield TrainingSet(
            features.sparkSession,
            packed,
            list(providers),
            outcome_counts,
            bounds,
            exact,
            settings,
        )


def _compute_bin_bounds(
    packed: DataFrame, n_features: int, max_thresholds: int | None
) -> BinBounds:
    """Compute bin bounds from each provider's feature quantiles. The result is independent of partitioning."""
    n_quantiles = max_thresholds or SCREENING_BINS
    histogram = packed.mapInArrow(
        blocks.count_rough_values,
        "provider bigint, feature bigint, value double, n bigint",
    )
    feature_window = "PARTITION BY provider, feature"
    cumulative = f"sum(n) OVER ({feature_window} ORDER BY value)"
    total = f"sum(n) OVER ({feature_window})"
    crosses_quantile = f"{cumulative} * {n_quantiles} div {total} > ({cumulative} - n) * {n_quantiles} div {total}"
    quantiles = (
        histogram.groupBy("provider", "feature", "value")
        .agg(expr("sum(n) AS n"))
        .selectExpr(
            "provider",
            "feature",
            "value",
            f"lead(value) OVER ({feature_window} ORDER BY value) AS next_value",
            f"count(*) OVER ({feature_window}) <= {n_quantiles} OR {crosses_quantile} AS is_chosen",
            f"min(value) OVER ({feature_window}) AS lowest",
        )
        .where("is_chosen")
    )
    bounds = defaultdict(lambda: [[] for _ in range(n_features)])
    for provider, feature_idx, value, next_value, _, min_value in quantiles.collect():
        upper_bounds = bounds[provider][feature_idx]
        if max_thresholds is None:
            upper_bounds += [np.nextafter(value, -np.inf), value]
        elif next_value is not None:
            upper_bounds.append((value + next_value) / 2)
        if next_value is None:
            # Pad the outer bounds to allow for the histogram's rounding, so that every non-empty bin is finite.
            upper_bounds += [
                min_value - abs(min_value) / 50 - 1,
                value + abs(value) / 50 + 1,
            ]
    return {
        provider: [np.sort(upper_bounds) for upper_bounds in feature_bounds]
        for provider, feature_bounds in bounds.items()
    }
