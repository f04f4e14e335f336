"""Expose a stored success model as Spark columns, so that scoring needs no join or shuffle.

A small model becomes nested conditionals, which Spark compiles. A large one would take too long to plan, so its
node arrays are broadcast and traversed for each batch of rows. Both approaches give bit-identical results.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit

from payroute.functions.literals import sql_array, sql_double, sql_lookup
from payroute.settings import DEFAULTS, Settings, TreeLimits
from payroute.sources.tables import MODEL_NODES
from payroute.trees.forest import LEAF, Forest, group_rows_by_value
from payroute.trees.leaf_sets import Inputs, LeafSets

# Fold number of a tree fitted on all training rows. It is used for inspection, not prediction.
FULL_FIT_FOLD = -1

# Model size depends on the tree limits, not on the size of the log. At 40 bytes per node, this caps the
# broadcast size. It allows a depth of 16 with four providers.
MAX_MODEL_NODES = 4_000_000

# Trees compare doubles; ``with_model_inputs`` casts the decimal amount once.
AMOUNT_INPUT = "amount_value"

_LEAF_TYPE = "struct<node_no: int, score: double>"
_NODE_KEY_TYPE = "struct<fold: int, node_no: int>"


def check_model_size(
    configs: Mapping[str, Sequence[TreeLimits]], settings: Settings = DEFAULTS
) -> None:
    """Raise ``ValueError`` before training if the tree limits could produce a model too large to load."""
    max_nodes = sum(
        max(limits.most_nodes for limits in psp_configs)
        for psp_configs in configs.values()
    ) * (settings.n_folds + 1)
    if max_nodes > MAX_MODEL_NODES:
        raise ValueError(
            f"trees this deep could have {max_nodes:,} nodes, but a model may have {MAX_MODEL_NODES:,}"
        )


def with_model_inputs(features: DataFrame) -> DataFrame:
    return features.selectExpr("*", f"double(amount) AS {AMOUNT_INPUT}")


class SuccessModel(ABC):
    """Trees keyed by provider and fold. A provider's prediction is the mean leaf ``prob`` across its fold trees.

    The returned columns expect rows from ``with_model_inputs``. A row goes left if its value is <= the threshold.
    """

    def __init__(self, forest: Forest):
        self.forest = forest
        self.providers = forest.providers

    @staticmethod
    def from_nodes(nodes: DataFrame, settings: Settings = DEFAULTS) -> SuccessModel:
        """Load a model from a node table in which the root is 1 and node n has children 2n and 2n + 1."""
        nodes_with_prob = (
            nodes if "prob" in nodes.columns else nodes.withColumn("prob", lit(None))
        )
        table = (
            MODEL_NODES.conform(nodes_with_prob).limit(MAX_MODEL_NODES + 1).toArrow()
        )
        if len(table) > MAX_MODEL_NODES:
            raise ValueError(f"the model has more than {MAX_MODEL_NODES:,} rows")
        forest = Forest.of(table, settings.features, settings.n_folds)
        is_small = len(table) <= settings.max_compiled_nodes
        return (
            CompiledModel(forest)
            if is_small
            else BroadcastModel(forest, nodes.sparkSession)
        )

    @abstractmethod
    def probabilities(
        self,
        providers: Sequence[str],
        inputs: Inputs | None = None,
        condition: str = "true",
    ) -> Column:
        """Return each provider's calibrated success probability; null, without scoring, unless ``condition`` holds."""

    def settled(
        self, df: DataFrame, providers: Sequence[str], fixed_inputs: Mapping[str, str]
    ) -> DataFrame:
        """Prepare ``df`` for ``rescored``. ``fixed_inputs`` maps the features that will not change to their columns."""
        return df

    def rescored(
        self,
        providers: Sequence[str],
        fixed_inputs: Mapping[str, str],
        varying_inputs: Inputs,
        condition: str,
    ) -> Column:
        """Return ``probabilities`` for rows from ``settled``, taking all other features from ``varying_inputs``."""
        return self.probabilities(
            providers, {**fixed_inputs, **varying_inputs}, condition
        )

    @abstractmethod
    def own_probability(self) -> Column:
        """Return the calibrated success probability for the row's ``psp``, or null if the model cannot score it."""

    @abstractmethod
    def own_leaf(self, fold_expr: str) -> Column:
        """Return the leaf ``node_no`` and ``score`` from the tree, if any, for the row's ``psp`` and ``fold_expr``."""

    @abstractmethod
    def own_leaves(self) -> Column:
        """Return the ``fold`` and leaf ``node_no`` reached in every tree of the row's ``psp``."""


class CompiledModel(SuccessModel):
    """Compiles each tree to a SQL expression."""

    def probabilities(
        self,
        providers: Sequence[str],
        inputs: Inputs | None = None,
        condition: str = "true",
    ) -> Column:
        return _without_whole_stage_codegen(
            sql_array((self._probability(psp, inputs) for psp in providers), "double"),
            condition,
        )

    def settled(
        self, df: DataFrame, providers: Sequence[str], fixed_inputs: Mapping[str, str]
    ) -> DataFrame:
        masks = _without_whole_stage_codegen(
            LeafSets(self.forest, providers).reachable(fixed_inputs)
        )
        return df.select(
            *(name for name in df.columns if name not in fixed_inputs.values()),
            masks.alias("leaf_sets"),
        )

    def rescored(
        self,
        providers: Sequence[str],
        fixed_inputs: Mapping[str, str],
        varying_inputs: Inputs,
        condition: str,
    ) -> Column:
        return _without_whole_stage_codegen(
            self.rescored_sql(providers, varying_inputs), condition
        )

    def rescored_sql(self, providers: Sequence[str], varying_inputs: Inputs) -> str:
        return LeafSets(self.forest, providers).probabilities(
            "leaf_sets", varying_inputs
        )

    def own_probability(self) -> Column:
        return _without_whole_stage_codegen(
            sql_lookup(
                "psp", {psp: self._probability(psp) for psp in self.providers}, "double"
            )
        )

    def own_leaf(self, fold_expr: str) -> Column:
        def leaf_sql(node_idx: int) -> str:
            return f"named_struct('node_no', {self.forest.node_no[node_idx]}, 'score', {sql_double(self.forest.score[node_idx])})"

        def fold_case_sql(roots: Mapping[int, int]) -> str:
            branches = (
                f"WHEN {fold_expr} = {fold} THEN {self._tree(root, leaf_sql)}"
                for fold, root in roots.items()
            )
            return f"CASE {' '.join(branches)} END"

        trees = {psp: fold_case_sql(roots) for psp, roots in self.forest.roots.items()}
        return _without_whole_stage_codegen(sql_lookup("psp", trees, _LEAF_TYPE))

    def own_leaves(self) -> Column:
        def node_key_sql(fold: int, root: int) -> str:
            return f"named_struct('fold', {fold}, 'node_no', {self._tree(root, lambda node_idx: self.forest.node_no[node_idx])})"

        node_keys = {
            psp: sql_array(map(node_key_sql, roots, roots.values()), _NODE_KEY_TYPE)
            for psp, roots in self.forest.roots.items()
        }
        return _without_whole_stage_codegen(
            sql_lookup("psp", node_keys, f"array<{_NODE_KEY_TYPE}>")
        )

    def _probability(self, psp: str, inputs: Inputs | None = None) -> str:
        roots = self.forest.predicting_roots(psp)
        prob_exprs = (
            self._tree(
                root, lambda node_idx: sql_double(self.forest.prob[node_idx]), inputs
            )
            for root in roots
        )
        return f"({' + '.join(prob_exprs)}) / {len(roots)}D"

    def _tree(
        self,
        root: int,
        leaf_value: Callable[[int], object],
        inputs: Inputs | None = None,
    ) -> str:
        """Return SQL for ``leaf_value`` of the leaf that a row reaches. Splits on known inputs are constant-folded."""
        forest = self.forest
        sources = _resolve_inputs(self.forest.features, inputs)

        def subtree_sql(node_idx: int) -> str:
            if forest.feature[node_idx] == LEAF:
                return str(leaf_value(node_idx))
            source = sources[forest.features[forest.feature[node_idx]]]
            threshold = forest.threshold[node_idx]
            if math.isnan(threshold):
                return subtree_sql(forest.right[node_idx])
            if not isinstance(source, str):
                return subtree_sql(forest.right[node_idx] - (source <= threshold))
            left = subtree_sql(forest.right[node_idx] - 1)
            right = subtree_sql(forest.right[node_idx])
            return (
                left
                if left == right
                else f"IF({source} <= {sql_double(threshold)}, {left}, {right})"
            )

        return subtree_sql(root)


class BroadcastModel(SuccessModel):
    """Broadcasts the node arrays to each executor once, so the query plan does not grow with the model."""

    def __init__(self, forest: Forest, spark: SparkSession):
        super().__init__(forest)
        self._arrays = spark.sparkContext.broadcast(tuple(forest))
        self._used_features = forest.used_features or forest.features[:1]

    def probabilities(
        self,
        providers: Sequence[str],
        inputs: Inputs | None = None,
        condition: str = "true",
    ) -> Column:
        def score_batch(
            forest: Forest, values: np.ndarray, row_mask: pa.Array
        ) -> pa.Array:
            rows = np.flatnonzero(row_mask)
            probs = np.transpose(
                [forest.probability(values[rows], psp) for psp in providers]
            )
            offsets = len(providers) * np.searchsorted(rows, np.arange(len(values) + 1))
            return pa.ListArray.from_arrays(
                offsets, probs.ravel(), mask=pc.invert(row_mask)
            )

        return self._column(
            score_batch, "array<double>", f"({condition}) IS TRUE", inputs=inputs
        )

    def own_probability(self) -> Column:
        def score_batch(forest: Forest, values: np.ndarray, psps: pa.Array) -> pa.Array:
            probs = np.zeros(len(values))
            null_mask = np.ones(len(values), bool)
            for psp, rows in group_rows_by_value(psps, forest.providers):
                probs[rows], null_mask[rows] = (
                    forest.probability(values[rows], psp),
                    False,
                )
            return pa.array(probs, mask=null_mask)

        return self._column(score_batch, "double", "psp")

    def own_leaf(self, fold_expr: str) -> Column:
        def score_batch(
            forest: Forest, values: np.ndarray, psps: pa.Array, folds: pa.Array
        ) -> pa.Array:
            leaves = np.full(len(values), -1)
            for psp, rows in group_rows_by_value(psps, forest.roots):
                for fold, fold_rows in group_rows_by_value(
                    folds.take(rows), forest.roots[psp]
                ):
                    leaves[rows[fold_rows]] = forest.leaves(
                        values[rows[fold_rows]], [forest.roots[psp][fold]]
                    ).ravel()
            nodes = pa.StructArray.from_arrays(
                [forest.node_no, forest.score], ["node_no", "score"]
            )
            return nodes.take(pa.array(leaves, mask=leaves < 0))

        return self._column(score_batch, _LEAF_TYPE, "psp", fold_expr)

    def own_leaves(self) -> Column:
        def score_batch(forest: Forest, values: np.ndarray, psps: pa.Array) -> pa.Array:
            shape = len(values), max(map(len, forest.roots.values()))
            folds = np.zeros(shape, np.int32)
            node_numbers = np.zeros(shape, np.int32)
            for psp, rows in group_rows_by_value(psps, forest.roots):
                roots = forest.roots[psp]
                folds[rows, : len(roots)] = list(roots)
                node_numbers[rows, : len(roots)] = forest.node_no.take(
                    forest.leaves(values[rows], list(roots.values()))
                )
            has_leaf = node_numbers > 0
            node_keys = pa.StructArray.from_arrays(
                [folds[has_leaf], node_numbers[has_leaf]], ["fold", "node_no"]
            )
            return pa.ListArray.from_arrays(
                np.cumsum([0, *has_leaf.sum(axis=1)]), node_keys
            )

        return self._column(score_batch, f"array<{_NODE_KEY_TYPE}>", "psp")

    def _column(
        self,
        score_batch: Callable,
        result_type: str,
        *extra_exprs: str,
        inputs: Inputs | None = None,
    ) -> Column:
        """Apply ``score_batch`` in an Arrow UDF to the forest, a batch's feature values and the SQL ``extra_exprs``."""
        broadcast_arrays = self._arrays
        feature_names = self._used_features

        @arrow_udf(result_type)
        def traverse_trees(features: pa.Array, *columns: pa.Array) -> pa.Array:
            forest = Forest(*broadcast_arrays.value)
            values = forest.values(
                dict(zip(feature_names, features.flatten(), strict=True)), len(features)
            )
            return score_batch(forest, values, *columns)

        feature_exprs = (
            f"double({source}) AS {name}"
            for name, source in _resolve_inputs(feature_names, inputs).items()
        )
        return traverse_trees(
            expr(f"struct({', '.join(feature_exprs)})"), *map(expr, extra_exprs)
        )


def _resolve_inputs(features: Sequence[str], inputs: Inputs | None) -> Inputs:
    overrides = {"amount": AMOUNT_INPUT, **(inputs or {})}
    return {name: overrides.get(name, name) for name in features}


def _without_whole_stage_codegen(expression: str, condition: str = "true") -> Column:
    """Return ``expression`` where ``condition`` holds and null elsewhere. Use for expressions containing whole trees.

    Whole-stage code generation would put all trees into one method, too long for the JVM to compile.
    The lambda opts this one projection out of it, and Spark then generates many short methods, which
    run about eight times faster.
    """
    return expr(f"IF(forall(array({condition}), holds -> holds), {expression}, NULL)")
