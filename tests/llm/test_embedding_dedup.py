from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from payroute.llm.embedding_dedup import _SimilaritySearch, embedding_groups
from payroute.llm.rotation_codes import RotationQuantizer, l2_normalize
from payroute.llm.tables import EMBEDDINGS
from payroute.runtime import create_small_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows


def test_estimates_are_unbiased_over_rotations():
    vector = np.eye(15)[:1]
    query = np.array([[0.6, 0.8] + [0.0] * 13])
    quantizers = [RotationQuantizer(15, seed) for seed in range(1500)]
    estimates = [
        q.estimate(q.encode(vector), q.encode(query)).item() for q in quantizers
    ]
    assert (
        np.mean(estimates) == pytest.approx(0.6, abs=0.01) and np.std(estimates) > 0.1
    )


def test_error_bound_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    rng = np.random.default_rng(1)
    quantizer = RotationQuantizer(64, seed=1)
    unit_vectors = l2_normalize(rng.standard_normal((1500, 64)))
    noise = rng.standard_normal((1500, 64))
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    codes = quantizer.encode(unit_vectors)
    neighbor_codes = quantizer.encode(
        0.98 * unit_vectors + (1 - 0.98**2) ** 0.5 * orthogonal
    )
    assert (codes.signs.shape, codes.levels.shape) == ((1500, 8), (1500, 32))
    is_candidate = quantizer.could_reach(codes, neighbor_codes, 0.98, 1e-6)
    assert np.diag(is_candidate).all() and is_candidate.sum() < 1500 + 10
    assert (
        0
        < 1 - np.diag(quantizer.could_reach(codes, neighbor_codes, 0.98, 0.5)).mean()
        < 0.5
    )


@pytest.mark.parametrize("cell_size", [60, 1024])
def test_groups_match_brute_force_even_with_skewed_cells(spark, cell_size):
    rows = corpus.embeddings(900, seed=2)[:900]
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    norms = np.linalg.norm(vectors, axis=1)
    is_comparable = (labels[:, None] == labels) & (ids[:, None] != ids)
    cosines = is_comparable * (vectors @ vectors.T) / np.outer(norms, norms)
    assert (np.abs(cosines - 0.98) < 0.001).sum() > 1000
    adjacency = cosines >= 0.98
    roots = corpus.smallest_reachable(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = [
        (vec_id, n_links, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n_links in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]
    assert_same_rows(
        embedding_groups(
            create_small_dataframe(spark, rows, EMBEDDINGS.ddl), cell_size=cell_size
        ),
        expected,
    )


def random_anisotropic_vectors(
    n: int, mean_cosine: float, dimension: int = 64
) -> np.ndarray:
    """Generate independent random unit vectors biased toward a common direction."""
    noise = l2_normalize(np.random.default_rng(n).standard_normal((n, dimension)))
    return l2_normalize(
        (mean_cosine / dimension) ** 0.5 + (1 - mean_cosine) ** 0.5 * noise
    )


def tiles_per_vector(unit_vectors: np.ndarray) -> float:
    search, (n, dimension) = _SimilaritySearch(0.98, 5e-7, 1024, 13), unit_vectors.shape
    embeddings = pa.ListArray.from_arrays(
        np.arange(n + 1) * dimension, unit_vectors.ravel()
    )
    constants = {
        name: np.full(n, value)
        for name, value in {"label": 0, "dimension": dimension, "size": n}.items()
    }
    table = pa.table({"node": np.arange(n), "embedding": embeddings, **constants})
    lsh_params = search.choose_cuts(table[:512]).take(np.zeros(n, int))
    table = table.append_column("n_planes", lsh_params["n_planes"]).append_column(
        "centre", lsh_params["centre"]
    )
    cells = pa.Table.from_batches(search.encode(table.to_batches(10_000)))[
        "cells"
    ].combine_chunks()
    hash_table_ids = (
        np.arange(len(cells.values))
        - cells.offsets.to_numpy()[cells.value_parent_indices()]
    )
    _, cell_sizes = np.unique(
        hash_table_ids << 40 | cells.values.to_numpy(), return_counts=True
    )
    return cell_sizes @ np.maximum(np.round(cell_sizes / 1024), 1) / n


def test_tiles_per_vector_do_not_double_with_10x_anisotropic_vectors():
    baseline_tiles, scaled_tiles = (
        tiles_per_vector(random_anisotropic_vectors(n, 0.5)) for n in (20_000, 200_000)
    )
    assert scaled_tiles < 2 * baseline_tiles and scaled_tiles < 40


def test_finds_all_pairs_at_threshold_for_anisotropic_vectors(spark):
    unit_vectors = random_anisotropic_vectors(3000, 0.7)
    noise = np.random.default_rng(1).standard_normal((3000, 64))
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [unit_vectors, 0.98001 * unit_vectors + (1 - 0.98001**2) ** 0.5 * orthogonal]
    )
    n_links = ((vectors @ vectors.T >= 0.98).sum(axis=1) - 1).tolist()
    embeddings_df = create_small_dataframe(
        spark,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
        EMBEDDINGS.ddl,
    )
    assert min(n_links) == 1
    assert_same_rows(
        embedding_groups(embeddings_df, cell_size=300).select("vec_id", "n_links"),
        enumerate(n_links),
    )


def test_handles_duplicate_rows_null_ids_extreme_magnitudes_and_conflicting_columns(
    spark,
):
    rows = [(4, [3.0, 4.0], "a")] * 2 + [
        (None, [3.0, 4.0], "a"),
        (2, [3e300, 4e300], "a"),
        (9, [3e-300, 4e-300], "a"),
    ]
    embeddings_df = create_small_dataframe(
        spark,
        [*rows, (1, [3.0, 4.0], "b")],
        "vec_id int, embedding array<double>, label string",
    )
    result_df = embedding_groups(
        corpus.with_conflicting_columns(embeddings_df, "node", "cell", "kept")
    )
    expected = [(4, 3, 2, False)] * 2 + [
        (None, 0, None, True),
        (2, 3, 2, True),
        (9, 3, 2, False),
        (1, 0, 1, True),
    ]
    assert_same_rows(result_df, expected)
