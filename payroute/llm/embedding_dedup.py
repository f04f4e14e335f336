"""Find near-duplicate embeddings by filtering pairs with quantized codes, then verifying candidates exactly.

Each label's vectors are bucketed into cells by random-hyperplane locality-sensitive hashing (LSH), using
enough independent hash tables (the ``cutting`` column) for similar pairs to collide. Only quantized codes
are shuffled to the cells to estimate cosine similarity. Full vectors are joined back only for pairs whose
confidence bound reaches the threshold, and are compared in double precision. Oversized cells are split into
tiles, each of which emits neighbor counts and a spanning forest, so pairs are never materialized as rows.

A label's vectors usually share a direction, so hyperplanes through the origin would produce skewed cells.
The hyperplanes instead pass through a center between the origin and the mean. Centering widens the angle
between similar vectors, especially near the center, so each vector's number of hash tables depends on its
distance from the center.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, posexplode, size

from payroute.llm.arrays import sum_by_group
from payroute.llm.components import connected_components
from payroute.llm.rotation_codes import (
    QuantizedVectors,
    RotationQuantizer,
    l2_normalize,
)
from payroute.runtime import staged

VALID_VECTOR_FILTER = """(label IS NOT NULL AND vec_id IS NOT NULL
    AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)) IS TRUE"""
CODES_SCHEMA = (
    "signs binary, factor double, levels binary, step double, cells array<bigint>"
)
CELL_KEY = ["label", "dimension", "cutting", "cell"]
TILE_KEY = [*CELL_KEY, "low", "high"]
# Maximum additional hyperplanes per label, beyond the number needed for uniformly distributed vectors.
MAX_EXTRA_PLANES = 8


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_probability: float = 1e-6,
    cell_size: int = 1024,
    seed: int = 13,
    sample_size: int = 512,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``vec_id, embedding, label`` row.

    Vectors with the same label and dimension are linked if their cosine similarity is at least ``threshold``.
    There are no false positives, and each matching pair is missed with probability at most
    ``miss_probability``, regardless of input size. ``component_id`` is the smallest id in the component, and
    that vector is kept. Exact duplicates are merged before comparison, and each task compares roughly
    ``cell_size`` by ``cell_size`` vectors at a time. Each label's center and hyperplane count are tuned on
    about ``sample_size`` vectors and only affect performance.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros, or contains a
    null or non-finite element. Rows with the same id must be duplicates, and are linked to each other.
    Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1 and cell_size > 0):
        raise ValueError(
            "threshold and miss_probability must lie between 0 and 1, and cell_size must be positive"
        )
    embedding_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    rows = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").cast(embedding_type), "label"
    )
    by_vector = rows.where(VALID_VECTOR_FILTER).groupBy("label", "embedding")
    unique_vectors = staged(
        by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )

    edges = staged(
        _find_edges_by_tile(
            unique_vectors,
            _SimilaritySearch(threshold, miss_probability / 2, cell_size, seed),
            sample_size,
        )
    )
    neighbor_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = staged(
        neighbor_counts.join(
            connected_components(edges.select("node", "lowest")), "node", "left"
        )
    )

    valid_rows = rows.where(VALID_VECTOR_FILTER).join(
        staged(unique_vectors.where("copies > 1")), ["label", "embedding"], "left"
    )
    valid_results = (
        valid_rows.withColumn("node", coalesce("node", "vec_id"))
        .join(components, "node", "left")
        .selectExpr(
            "vec_id",
            "zeroifnull(copies - 1) + zeroifnull(partners) AS n_links",
            "coalesce(root, node) AS component_id",
        )
    )
    invalid_results = rows.where(f"NOT {VALID_VECTOR_FILTER}").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_results.union(invalid_results).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _find_edges_by_tile(
    vectors: DataFrame, search: _SimilaritySearch, sample_size: int
) -> DataFrame:
    """Return each linked ``node`` per tile, with its neighbor count (``partners``) and local root (``lowest``)."""
    with_dimension = vectors.select(
        "node", "label", size("embedding").alias("dimension"), "embedding"
    )
    group_key = ["label", "dimension"]
    group_sizes = staged(
        with_dimension.groupBy(*group_key)
        .agg(expr("count(*) AS size"))
        .where("size > 1")
    )
    sampled = with_dimension.join(
        group_sizes.where(f"size > {search.cell_size}"), group_key
    )
    sampled = sampled.where(f"pmod(xxhash64(node), size) < {sample_size}").groupBy(
        *group_key
    )
    params_schema = f"{with_dimension.select(*group_key).schema.toDDL()}, n_planes int, centre binary"
    lsh_params = group_sizes.join(
        sampled.applyInArrow(lambda sample: search.choose_cuts(sample), params_schema),
        group_key,
        "left",
    )
    with_params = with_dimension.join(
        staged(
            lsh_params.selectExpr(
                *group_key, "zeroifnull(n_planes) AS n_planes", "centre"
            )
        ),
        group_key,
    )
    encoded_schema = f"{with_params.drop('embedding', 'n_planes', 'centre').schema.toDDL()}, {CODES_SCHEMA}"
    encoded = staged(
        with_params.mapInArrow(lambda batches: search.encode(batches), encoded_schema)
    )

    bucketed = encoded.select("*", posexplode("cells").alias("cutting", "cell"))
    bucketed = bucketed.withColumn("cells", expr("slice(cells, 1, cutting)"))
    part_counts = bucketed.groupBy(*CELL_KEY).agg(
        expr(f"int(round(count(*) / {search.cell_size})) AS n_parts")
    )
    bucketed = bucketed.join(
        staged(part_counts.where("n_parts > 1")), CELL_KEY, "left"
    ).fillna({"n_parts": 1})
    bucketed = bucketed.withColumn("part", expr("int(pmod(xxhash64(node), n_parts))"))
    tiled = bucketed.withColumn("other", explode(expr("sequence(0, n_parts - 1)")))
    tiled = tiled.selectExpr(
        "*", "least(part, other) AS low", "greatest(part, other) AS high"
    ).drop("n_parts", "other")

    candidates = tiled.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: search.screen(tile), tiled.schema
    )
    candidate_tiles = candidates.join(vectors.drop("label"), "node").groupBy(*TILE_KEY)
    return candidate_tiles.applyInArrow(
        lambda tile: search.recompute(tile),
        "node bigint, partners bigint, lowest bigint",
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side search logic. LSH and the quantized filter may each miss a pair with ``miss_probability``."""

    threshold: float
    miss_probability: float
    cell_size: int
    seed: int
    _rotations: dict[int, RotationQuantizer] = field(default_factory=dict)

    @property
    def reach(self) -> float:
        """Maximum Euclidean distance between two unit vectors that meet the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    def n_cuttings(
        self, unit_vectors: np.ndarray, centers: np.ndarray, n_planes: int
    ) -> np.ndarray:
        """Return the number of hash tables each vector needs to collide with any given neighbor at least once.

        All points within ``reach`` of a vector lie in a cone whose apex is the center. This bound holds for
        both vectors of a pair, so the smaller of their two table counts is sufficient.
        """
        cone_angle = np.arcsin(
            np.minimum(self.reach / np.linalg.norm(unit_vectors - centers, axis=1), 1)
        )
        max_angle = np.where(
            centers.any(axis=-1), cone_angle, math.acos(self.threshold)
        )
        table_miss_prob = np.maximum(
            1 - (1 - max_angle / math.pi) ** n_planes, self.miss_probability / 2
        )
        return np.ceil(
            math.log(self.miss_probability) / np.log(table_miss_prob)
        ).astype(np.int64)

    def choose_cuts(self, sample: pa.Table) -> pa.Table:
        """Choose the ``n_planes`` and ``centre`` that minimize a label's expected number of tile assignments."""
        unit_vectors = _normalize_embeddings(sample.sort_by("node"))
        n_cells = sample["size"][0].as_py() / self.cell_size
        mean = unit_vectors.mean(axis=0)
        min_planes = math.ceil(math.log2(n_cells))
        # Keep the center at least 2 * reach from every unit vector to bound the cone angles.
        farthest_center = mean * min(
            max(1 - 2 * self.reach - 1e-3, 0) / max(np.linalg.norm(mean), 1e-3), 1
        )
        options = []
        for center in np.multiply.outer([0, 0.5, 0.75, 1], farthest_center):
            centered = l2_normalize(unit_vectors - center)
            collision_prob = (
                1 - np.arccos(np.clip(centered @ centered.T, -1, 1)) / math.pi
            )
            np.fill_diagonal(collision_prob, 0)
            for n_planes in range(min_planes, min_planes + MAX_EXTRA_PLANES + 1):
                n_parts = np.maximum(
                    n_cells * (collision_prob**n_planes).mean(axis=1), 1
                )
                options.append(
                    (
                        self.n_cuttings(unit_vectors, center, n_planes) @ n_parts,
                        n_planes,
                        center.tobytes(),
                    )
                )
        _, n_planes, center = min(options)
        key_row = sample.select(["label", "dimension"])[:1]
        return key_row.append_column("n_planes", [np.int32([n_planes])]).append_column(
            "centre", [[center]]
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each vector with its quantized codes and its cell id in each of its hash tables."""
        for batch in batches:
            shapes = np.column_stack([batch["dimension"], batch["n_planes"]])
            for dimension, n_planes in np.unique(shapes, axis=0).tolist():
                rows = batch.filter((shapes == (dimension, n_planes)).all(axis=1))
                unit_vectors = _normalize_embeddings(rows)
                centers = (
                    _matrix(rows["centre"]).view(np.float64)
                    if n_planes
                    else np.zeros(dimension)
                )
                rows = rows.drop_columns(["embedding", "n_planes", "centre"])
                for name, values in (
                    self._rotation(dimension).encode(unit_vectors)._asdict().items()
                ):
                    rows = rows.append_column(
                        name,
                        pa.array(values if values.ndim == 1 else map(bytes, values)),
                    )

                # Draw hyperplanes one table at a time so batches stay consistent even if their table counts differ.
                rng, centered = (
                    np.random.default_rng([self.seed, dimension, 1 + n_planes]),
                    unit_vectors - centers,
                )
                n_tables, bit_weights = self.n_cuttings(
                    unit_vectors, centers, n_planes
                ), 1 << np.arange(n_planes)
                sign_bits = (
                    centered @ rng.standard_normal((dimension, n_planes)) > 0
                    for _ in range(n_tables.max())
                )
                cells = np.column_stack([bits @ bit_weights for bits in sign_bits])
                cells_per_vector = [
                    row[:n] for row, n in zip(cells, n_tables.tolist(), strict=True)
                ]
                yield rows.append_column(
                    "cells", pa.array(cells_per_vector, pa.list_(pa.int64()))
                )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to rows in at least one candidate pair, using the quantized codes."""
        left, right, _ = self._open_pairs(tile)
        return tile.take(np.union1d(left, right))

    def recompute(self, tile: pa.Table) -> pa.Table:
        """Verify a filtered tile's candidate pairs using exact cosine similarity."""
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        unit_vectors = _normalize_embeddings(tile)
        left, right, is_candidate = self._open_pairs(tile)
        src, dst = np.nonzero(
            is_candidate
            & (unit_vectors[left] @ unit_vectors[right].T >= self.threshold)
        )
        src, dst = left[src], right[dst]
        neighbor_counts = sum_by_group(src, copies[dst], len(nodes)) + sum_by_group(
            dst, copies[src], len(nodes)
        )
        roots = nodes[_local_component_roots(src, dst, len(nodes))]
        return pa.table(
            {"node": nodes, "partners": neighbor_counts, "lowest": roots}
        ).filter(neighbor_counts > 0)

    def _open_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices for the ``low`` and ``high`` parts (possibly the same) and their candidate pair mask."""
        dimension, table_index, low, high = (
            tile[name][0].as_py() for name in ("dimension", "cutting", "low", "high")
        )
        nodes, parts, cells = (
            _matrix(tile[name]) for name in ("node", "part", "cells")
        )
        codes = QuantizedVectors(
            *(_matrix(tile[name]) for name in QuantizedVectors._fields)
        )
        quantizer = self._rotation(dimension)

        left = np.flatnonzero(parts == low)
        right = np.flatnonzero(parts == high)
        is_candidate = quantizer.could_reach(
            codes.take(left), codes.take(right), self.threshold, self.miss_probability
        )
        if low == high:
            is_candidate &= nodes[left, None] < nodes[right]
        left, right, is_candidate = _prune_candidates(left, right, is_candidate)
        # Deduplicate pairs across hash tables by keeping only their first collision.
        for earlier_cells in cells.T[:table_index]:
            is_candidate &= earlier_cells[left, None] != earlier_cells[right]
        return _prune_candidates(left, right, is_candidate)

    def _rotation(self, dimension: int) -> RotationQuantizer:
        if dimension not in self._rotations:
            self._rotations[dimension] = RotationQuantizer(dimension, self.seed)
        return self._rotations[dimension]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to NumPy: 1-D for numbers, 2-D for equal-length lists or byte strings."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
            len(column), -1
        )
    if pa.types.is_list(column.type):
        return pc.list_flatten(column).to_numpy().reshape(len(column), len(column[0]))
    return column.to_numpy()


def _normalize_embeddings(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return l2_normalize(_matrix(rows["embedding"]).astype(np.float64))


def _prune_candidates(
    left: np.ndarray, right: np.ndarray, is_candidate: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    return left[row_mask], right[column_mask], is_candidate[row_mask][:, column_mask]


def _local_component_roots(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given a tile's ``src``-``dst`` edges."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
