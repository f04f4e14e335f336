"""Build a trie of shared conversation prefixes bottom-up, by truncating paths one turn at a time.

At each depth, the conversations that end there are merged with the nodes rolled up from below. Each node is then
complete: it is emitted, truncated by one turn, and aggregated with its siblings into their parent. Nodes are
therefore discovered and aggregated in the same pass, and prefixes are never exploded per conversation.

Texts are hashed before any shuffle. With one shuffle per level, a single long conversation would cost hundreds
of shuffles, so each shuffle partitions rows by a shorter prefix, and tasks roll them up to that prefix locally.
The roll-up stops before any skewed prefix that would overload a task. Such a prefix is instead computed with
map-side partial aggregation, as the root always is.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from payroute.operators.ordering import add_range_partitions
from payroute.runtime import StagedTable, get_shuffle_partitions, staged

# A path has one step per turn: the node key (a digest of all turns so far) and the turn's length in code points.
NAME_BYTES, STEP_BYTES = 16, 20
EMPTY_ENDS_SHA256 = hashlib.sha256().hexdigest()

# The limit on turns one prefix may send to a task is the average per partition, clamped to this range.
TURNS_PER_TASK = (100, 500_000)
# Expected number of rows sampled by the load estimate for a prefix that is right at the limit.
PROBE_ROWS = 200
IDS_PER_PIECE = 4096

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)
LAYER_SCHEMA = pa.schema(
    {
        **dict.fromkeys(NODE_COLUMNS, pa.int64()),
        "ends_sha256": pa.string(),
        "name": pa.binary(),
        "parent_path": pa.binary(),
    }
)


@dataclass(slots=True)
class _NodeStats:
    """Partial aggregates for a node along ``path``. The sums exclude the node's own contribution."""

    path: bytes
    conv_id: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    ends_sha256: str | None

    def absorb(self, other: _NodeStats) -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.ends_sha256 = self.ends_sha256 or other.ends_sha256


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    task_turns: tuple[int, int] = TURNS_PER_TASK,
) -> DataFrame:
    """Return one row per distinct conversation prefix (by role and text) in ``turns``, plus one for the empty root.

    A node's members are the conversations that start with its prefix. ``conv_id`` is the smallest id among its
    ``n_convs`` members and, with ``depth``, identifies the node; ``parent_conv_id`` is its parent's ``conv_id``.
    ``n_children`` counts its children and ``n_leaves`` the leaves in its subtree. ``saved_tokens`` is the number
    of code points saved by processing each node of the subtree once instead of once per member. ``ends_sha256``
    is the hash of the ids of the members that end at the node, sorted ascending and comma-separated.
    ``task_turns`` does not affect the result.

    Turns are ordered by ``turn``, nulls first. Ties are broken deterministically by content alone, and a
    duplicate row counts as a repeated turn. A null role or text is treated as empty, texts are never truncated,
    and rows with a null ``conv_id`` are dropped. Conversations that are listed in ``conv_ids`` but have no turns
    end at the root. Other columns are ignored, and input with no conversations returns no rows.
    """
    paths = StagedTable(_paths(turns, conv_ids))
    terminal_nodes = StagedTable(_aggregate_terminal_nodes(paths.rows))
    paths.discard()
    top, n_turns = terminal_nodes.rows.selectExpr(
        "zeroifnull(max(depth))", "zeroifnull(sum(depth))"
    ).first()
    max_turns = min(
        max(n_turns // get_shuffle_partitions(turns.sparkSession), task_turns[0]),
        task_turns[1],
    )

    layers, pending = [], terminal_nodes.rows
    while top >= 0:
        floor = _lowest_uncrowded(pending, top, max_turns)
        keyed = pending.where(f"depth >= {floor}").selectExpr(
            f"{_node_key_sql(floor)} AS prefix", "*"
        )
        partitioned = keyed.repartition("prefix").sortWithinPartitions("prefix")
        layers.append(
            staged(
                partitioned.mapInArrow(
                    partial(_roll_up_prefixes, top, floor),
                    from_arrow_schema(LAYER_SCHEMA),
                )
            )
        )
        top = floor - 1
        pending = terminal_nodes.rows.where(f"depth <= {top}").unionByName(
            _propagate_to_parents(layers[-1])
        )
    terminal_nodes.discard()
    return _resolve_parents(reduce(DataFrame.union, layers))


def _node_key_sql(depth: int | str, path: str = "path") -> str:
    """Return a SQL expression for the key of the node at ``depth`` of a path. The root's key is empty."""
    return f"IF({depth} = 0, X'', substring({path}, int({STEP_BYTES} * ({depth} - 1) + 1), {NAME_BYTES}))"


def _paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return each conversation's ``path``, its ``depth`` and the key (``name``) of its terminal node."""

    @arrow_udf("binary")
    def encode_paths(conversations: pa.Array) -> pa.Array:
        return pa.array(
            (b"".join(_encode_path_steps(conv.as_py())) for conv in conversations),
            pa.binary(),
        )

    role = "coalesce(role, '')"
    text = "coalesce(text, '')"
    digest_sql = f"unhex(left(sha2(concat(length({role}), ':', {role}, {text}), 256), {2 * NAME_BYTES}))"
    step_sql = (
        f"struct(turn, {digest_sql} AS digest, length({text}) AS code_points) AS step"
    )
    steps = turns.selectExpr("bigint(conv_id) AS conv_id", step_sql)
    if conv_ids is not None:
        steps = steps.unionByName(
            conv_ids.selectExpr("bigint(conv_id) AS conv_id"), allowMissingColumns=True
        )
    sorted_steps = (
        steps.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(expr("sort_array(collect_list(step)) steps"))
    )
    paths = sorted_steps.select("conv_id", encode_paths("steps").alias("path"))
    return paths.selectExpr(
        "*",
        f"length(path) div {STEP_BYTES} AS depth",
        f"{_node_key_sql('depth')} AS name",
    )


def _encode_path_steps(turns: list[dict]) -> Iterator[bytes]:
    node_key = b""
    for turn in turns:
        node_key = hashlib.blake2b(
            node_key + turn["digest"], digest_size=NAME_BYTES
        ).digest()
        yield node_key + turn["code_points"].to_bytes(STEP_BYTES - NAME_BYTES)


def _aggregate_terminal_nodes(paths: DataFrame) -> DataFrame:
    """Return the ``depth`` and ``_NodeStats`` fields for each distinct complete conversation.

    The ids of a heavily duplicated conversation are sorted and serialized in chunks across many tasks. SHA-256
    cannot be parallelized, so one task then streams those chunks in order, holding one batch at a time.
    """

    def hash_conv_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        for node_key, chunks in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, ids) in enumerate(chunks):
                digest.update(b"," + ids if index else ids)
            yield node_key, digest.hexdigest()

    partitioned = add_range_partitions(
        paths.select("name", "conv_id"), ["name", "conv_id"], store=lambda df: df
    )
    ids_expr = expr(
        "binary(array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',')) AS ids"
    )
    chunks = partitioned.groupBy("name", expr(f"serial div {IDS_PER_PIECE}")).agg(
        expr("min(conv_id) AS first"), ids_expr
    )
    sorted_chunks = (
        chunks.repartition("name")
        .sortWithinPartitions("name", "first")
        .select("name", "ids")
    )
    schema = pa.schema({"name": pa.binary(), "ends_sha256": pa.string()})
    id_hashes = sorted_chunks.mapInArrow(
        lambda batches: _to_record_batches(hash_conv_ids(batches), schema),
        from_arrow_schema(schema),
    )

    member_aggs = expr("min(conv_id) AS conv_id"), expr("count(*) AS n_convs")
    distinct_paths = paths.groupBy("name", "depth", "path").agg(*member_aggs)
    zero_stats = (
        f"0L AS {name}" for name in ("n_children", "n_leaves", "saved_tokens")
    )
    return distinct_paths.join(id_hashes, "name").selectExpr(
        "depth", "path", "conv_id", "n_convs", *zero_stats, "ends_sha256"
    )


def _lowest_uncrowded(waiting: DataFrame, top: int, most_turns: int) -> int:
    """Choose a shallow roll-up depth at which no prefix has more than ``most_turns`` turns in the rows below it.

    Loads are estimated from a sample weighted by path length. At ``top``, a prefix has at most two rows.
    """
    powers = [2**exponent for exponent in range(top.bit_length())]
    candidate_depths = sorted(
        depth
        for depth in {*range(8), *powers, *(top - power for power in powers)}
        if 0 < depth < top
    )
    if not candidate_depths:
        return top
    sample_interval = max(most_turns // PROBE_ROWS, 1)
    sampled = waiting.where(f"pmod(xxhash64(path), {sample_interval}) < depth")
    prefixes = sampled.withColumn("floor", explode(lit(candidate_depths))).where(
        "floor <= depth"
    )
    loads = prefixes.groupBy("floor", expr(_node_key_sql("floor"))).agg(
        expr(f"sum(greatest(depth, {sample_interval})) - max(depth) AS beside_longest")
    )
    (max_skewed_depth,) = (
        loads.where(f"beside_longest > {most_turns}")
        .selectExpr("zeroifnull(max(floor))")
        .first()
    )
    return next((depth for depth in candidate_depths if depth > max_skewed_depth), top)


def _roll_up_prefixes(
    top: int, floor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    prefixes = groupby(_rows(batches), itemgetter(0))
    return _to_record_batches(
        (node for _, rows in prefixes for node in _roll_up_subtree(rows, top, floor)),
        LAYER_SCHEMA,
    )


def _roll_up_subtree(rows: Iterable[tuple], top: int, floor: int) -> Iterator[tuple]:
    """Yield a ``LAYER_SCHEMA`` row for each node under one prefix, from the deepest to the subtree root at ``floor``.

    The subtree root carries a ``parent_path`` instead of a parent id. Nodes at ``top`` keep their key (``name``)
    so that children from the previous layer can be joined to them.
    """
    stats_by_depth = defaultdict(list)
    for _, depth, *fields in rows:
        stats_by_depth[depth].append(_NodeStats(*fields))

    def upsert_node(
        level: dict[bytes, _NodeStats], stats: _NodeStats, depth: int
    ) -> _NodeStats:
        node = level.setdefault(
            stats.path[max(depth - 1, 0) * STEP_BYTES : depth * STEP_BYTES], stats
        )
        if node is not stats:
            node.absorb(stats)
        return node

    def init_level(depth: int) -> dict[bytes, _NodeStats]:
        level = {}
        for stats in stats_by_depth.get(depth, ()):
            upsert_node(level, stats, depth)
        return level

    next_level = init_level(max(stats_by_depth))
    for depth in range(max(stats_by_depth), floor - 1, -1):
        level, next_level, edges = next_level, init_level(depth - 1), []
        for step, node in level.items():
            node.n_leaves = max(node.n_leaves, 1)
            node.saved_tokens += (node.n_convs - 1) * int.from_bytes(step[NAME_BYTES:])
            parent_update = _NodeStats(
                node.path,
                node.conv_id,
                node.n_convs,
                1,
                node.n_leaves,
                node.saved_tokens,
                None,
            )
            edges.append(
                (step, node, upsert_node(next_level, parent_update, depth - 1))
            )
        for step, node, parent in edges:
            id_fields = node.conv_id, depth, parent.conv_id if depth > floor else None
            totals = node.n_convs, node.n_children, node.n_leaves, node.saved_tokens
            parent_path = (
                node.path[: (depth - 1) * STEP_BYTES] if 0 < depth == floor else None
            )
            yield *id_fields, *totals, node.ends_sha256 or EMPTY_ENDS_SHA256, (
                step[:NAME_BYTES] if depth == top else None
            ), parent_path


def _propagate_to_parents(layer: DataFrame) -> DataFrame:
    """Aggregate the shallowest nodes of ``layer`` into partial stats for their parents."""
    subtree_roots = layer.where("parent_path IS NOT NULL")
    parents = subtree_roots.groupBy(
        expr("depth - 1 AS depth"), expr("parent_path AS path")
    ).agg(
        expr("min(conv_id) AS conv_id"),
        expr("count(*) AS n_children"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_leaves", "saved_tokens")),
    )
    return parents.withColumn("ends_sha256", lit(None).cast("string"))


def _resolve_parents(nodes: DataFrame) -> DataFrame:
    """Fill in ``parent_conv_id`` for nodes whose parent was completed in a later layer.

    Both sides of the join are materialized, so Spark can split a skewed parent key.
    """
    unresolved = nodes.where("parent_path IS NOT NULL").withColumn(
        "name", expr(_node_key_sql("depth - 1", "parent_path"))
    )
    parents = nodes.where("name IS NOT NULL").selectExpr(
        "name", "conv_id AS parent_conv_id"
    )
    resolved = unresolved.drop("parent_conv_id").join(parents, "name")
    return (
        nodes.where("parent_path IS NULL")
        .unionByName(resolved)
        .select(*NODE_COLUMNS, "ends_sha256")
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, 10_000):
        yield pa.record_batch(list(map(list, zip(*batch_rows, strict=True))), schema)
