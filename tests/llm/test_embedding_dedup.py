import numpy as np
import pytest

from loadloom.llm import embedding_dedup, queries
from loadloom.llm.binary_codes import fit_rotation, normalize_rows
from loadloom.llm.embedding_dedup import EmbeddingDedupConfig, find_duplicate_embeddings
from tests.compare import collect_sorted
from tests.llm.corpus import find_connected_components, sort_rows, table

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def rotate_vectors(unit_vectors: np.ndarray, cosines: np.ndarray, rng) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        cosines[:, None] * unit_vectors
        + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal
    )


def search(spark, vectors: np.ndarray, settings=EmbeddingDedupConfig()):
    """Return the deduplication result sorted by ID, and the ground-truth adjacency matrix."""
    vectors = vectors.astype(np.float32)
    result_df = find_duplicate_embeddings(
        table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA), settings
    )
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    return result_df.toPandas().sort_values("vec_id"), (
        unit_vectors @ unit_vectors.T >= 0.95
    ) & ~np.eye(len(unit_vectors), dtype=bool)


def test_rotation_is_orthonormal_and_reduces_quantization_error():
    rng = np.random.default_rng(0)
    vectors = normalize_rows(
        rng.choice([-1.0, 1.0], (2000, 8)) @ np.linalg.qr(rng.normal(size=(8, 8)))[0]
    )
    rotation = fit_rotation(vectors, 8, rng)
    np.testing.assert_allclose(rotation.T @ rotation, np.eye(8), atol=1e-9)
    assert np.abs(vectors @ rotation).mean() > 1.05 * np.abs(vectors).mean()


@pytest.mark.parametrize(("width", "offset"), [(64, 0.0), (200, 1.0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, width, offset):
    rng = np.random.default_rng(width)
    unit_vectors = normalize_rows(rng.normal(offset, size=(700, width)))
    result_df, adjacency = search(
        spark,
        np.vstack(
            [
                unit_vectors,
                3 * rotate_vectors(unit_vectors, rng.uniform(0.945, 0.96, 700), rng),
            ]
        ),
    )
    assert (result_df.n_links <= adjacency.sum(axis=1)).all()
    assert result_df.n_links.sum() >= 0.97 * adjacency.sum() > 700


def test_dense_cluster_duplicates_and_chain_match_brute_force_with_small_tiles(
    spark, without_broadcasts
):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.normal(size=(100, 32)))
    dense_cluster = rotate_vectors(
        np.tile(unit_vectors[0], (120, 1)), rng.uniform(0.985, 0.9999, 120), rng
    )
    angles = np.arange(10)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = rng.permutation(
        np.vstack(
            [unit_vectors, dense_cluster, np.tile(dense_cluster[0], (60, 1)), chain]
        )
    )
    result_df, adjacency = search(
        spark, vectors, EmbeddingDedupConfig(recall=1, crowd_rows=30, tile_rows=20)
    )
    assert list(result_df.n_links) == list(adjacency.sum(axis=1))
    assert list(result_df.component_id) == find_connected_components(
        len(vectors), np.argwhere(adjacency)
    )
    assert list(result_df.kept) == list(result_df.vec_id == result_df.component_id)


def test_job_tiles_loose_cluster_once_and_matches_brute_force(
    spark, tmp_path, monkeypatch
):
    tiled_dfs = []
    original_deal_tiles = embedding_dedup.deal_tiles
    rng = np.random.default_rng(2)
    monkeypatch.setattr(
        embedding_dedup,
        "deal_tiles",
        lambda *args: tiled_dfs.append(original_deal_tiles(*args)) or tiled_dfs[-1],
    )
    unit_vectors = normalize_rows(rng.normal(size=(200, 64)))
    loose_cluster = rotate_vectors(
        np.tile(unit_vectors[0], (3000, 1)), rng.uniform(0.978, 0.99, 3000), rng
    )
    vectors = np.vstack([unit_vectors[1:], loose_cluster]).astype(np.float32)
    table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )

    result_df = queries.near_vectors(spark, str(tmp_path))
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    neighbor_counts = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    assert collect_sorted(result_df.drop("kept")) == [
        (vec_id, count, min(vec_id, 199))
        for vec_id, count in enumerate(neighbor_counts)
    ]
    assert (
        neighbor_counts[199:].min() < 2999
        and sum(tiled_df.count() for tiled_df in tiled_dfs) < 18 * 3000
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (20, [1e30, 2e30]),
        (20, [1e30, 2e30]),
        (21, [1e-30, 2e-30]),
        (None, [1.0, 2.01]),
        (22, [-1.0, -2.0]),
    ]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 0, 22, True),
    ]
    rows += [(30, [1.0, 2.0, 0.0]), (31, [1.0] * 500), (32, [2.0] * 500)]
    expected += [(30, 0, 30, True), (31, 1, 31, True), (32, 1, 31, False)]
    assert collect_sorted(
        find_duplicate_embeddings(table(spark, rows, EMBEDDING_SCHEMA))
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert find_duplicate_embeddings(table(spark, [], EMBEDDING_SCHEMA)).isEmpty()
