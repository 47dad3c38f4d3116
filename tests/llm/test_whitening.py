"""Compare whitening results with a direct eigendecomposition of the full dataset's covariance."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from loadloom.llm import queries
from loadloom.llm.whitening import (
    TrainingVectors,
    WhiteningModel,
    fit_whitening,
    identity_error,
    quantize_and_whiten,
)
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 0, 0, 0],
    [np.nan] * 5,
    [np.inf, 0, 0, 0, 0],
    [0.5, 0.5],
]


def make_fit_rows(spark, values) -> TrainingVectors:
    return TrainingVectors(
        table(spark, list(enumerate(np.asarray(values, float).tolist())), VECTOR_SCHEMA)
    )


def make_vectors_with_spectrum(std_devs, count=600):
    """Return (vectors, axes): zero-mean vectors with exactly these standard deviations along random orthonormal axes."""
    rng = np.random.default_rng(len(std_devs))
    left_basis = np.linalg.qr(
        np.column_stack([np.ones(count), rng.normal(size=(count, len(std_devs)))])
    )[0][:, 1:]
    axes = np.linalg.qr(rng.normal(size=(len(std_devs),) * 2))[0]
    return left_basis * np.sqrt(count) * std_devs @ axes, axes


def assert_components_match_covariance(result_df, ids, vectors):
    points = np.floor(256 * np.array(vectors, float)).astype(np.int64)
    unique_points = np.unique(points, axis=0)
    n, sums = len(unique_points), unique_points.sum(0)
    variances, axes = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(unique_points.T, bias=True))
    )
    whitened = ((points - sums / n) @ axes / np.sqrt(variances))[:, :4]
    deviations = ((n * points - sums) ** 2).sum(1)
    order = sorted(
        range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, deviations[i])
    )

    rows = result_df.orderBy("component", "vec_id", "deviation").collect()
    assert len(rows) == 4 * len(ids) and {row.n for row in rows} == {n}
    assert (
        len({row.identity_error for row in rows}) == 1
        and rows[0].identity_error < 1e-12
    )
    for component_index in range(4):
        component_rows = [row for row in rows if row.component == component_index + 1]
        assert [(row.vec_id, row.deviation) for row in component_rows] == [
            (ids[i], deviations[i]) for i in order
        ]
        actual = np.array([row.whitened for row in component_rows])
        expected = whitened[order, component_index]
        np.testing.assert_allclose(
            actual * np.sign(actual @ expected), expected, atol=1e-9
        )
        np.testing.assert_allclose(
            [row.explained for row in component_rows],
            variances[component_index] / variances.sum(),
            rtol=1e-12,
        )


def test_recovers_low_variance_components_lost_by_covariance_method(spark):
    std_devs = np.logspace(0, -11, 8)
    values, axes = make_vectors_with_spectrum(std_devs)
    assert (
        abs(np.linalg.eigvalsh(np.cov(values.T, bias=True))[0])
        > 100 * std_devs[-1] ** 2
    )
    training_vectors = make_fit_rows(spark, values)
    model = fit_whitening(training_vectors)
    np.testing.assert_allclose(np.sqrt(model.variances), std_devs, rtol=1e-4)
    np.testing.assert_allclose(np.abs(model.components @ axes.T), np.eye(8), atol=1e-5)
    assert identity_error(training_vectors, model) < 1e-4


def test_fit_is_numerically_stable_with_large_offset(spark):
    values = np.round(make_vectors_with_spectrum(np.array([50.0, 20, 5]))[0])
    model = fit_whitening(make_fit_rows(spark, values + 1e12))
    np.testing.assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(values.T, bias=True))[::-1],
        rtol=1e-8,
    )


@pytest.mark.parametrize(
    ("values", "rank"),
    [
        ([], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[1, 2, 3, 4, 5], [2, 0, 1, 9, 9], [0, 0, 7, 1, 1]], 2),
        ([[x, 0.3, y, x + y] for x in range(5) for y in range(4)], 2),
        ([[1, 0], [-1, 0], [0, 1], [0, -1]], 2),
    ],
)
def test_drops_zero_variance_components(spark, values, rank):
    training_vectors = make_fit_rows(spark, values)
    model = fit_whitening(training_vectors)
    assert (
        len(model.variances) == rank and identity_error(training_vectors, model) < 1e-10
    )


def test_invalid_vectors_whiten_to_null(spark):
    values = make_vectors_with_spectrum(np.arange(5.0, 0, -1), 30)[0].tolist()
    input_df = table(
        spark,
        list(enumerate([*values[:3], *INVALID_VECTORS, *values[3:]])),
        VECTOR_SCHEMA,
    )
    model = fit_whitening(TrainingVectors(input_df))
    actual = [
        row[1]
        for row in sorted(
            input_df.select("vec_id", model.whitened("embedding")).collect()
        )
    ]
    assert actual[3:9] == [None] * 6 and model.n_rows == 30
    np.testing.assert_allclose(
        np.cov(np.array(actual[:3] + actual[9:]).T, bias=True), np.eye(5), atol=1e-12
    )


@pytest.mark.parametrize(
    "values",
    [[], [[0.1, 0.7]] * 3, make_vectors_with_spectrum(np.array([3.0, 2, 1]), 20)[0]],
)
def test_model_round_trips_through_parquet(spark, tmp_path, values):
    model = fit_whitening(make_fit_rows(spark, values))
    model.to_table(spark).repartition(2).write.parquet(path := str(tmp_path / "model"))
    stored_df = spark.read.parquet(path)
    np.testing.assert_equal(vars(WhiteningModel.from_table(stored_df)), vars(model))
    for corrupt_df in (stored_df.filter("component > 0"), stored_df.union(stored_df)):
        with pytest.raises(ValueError, match="one row for each"):
            WhiteningModel.from_table(corrupt_df)


def test_duplicates_are_ignored_in_fit_but_preserved_in_output(spark):
    values = (make_vectors_with_spectrum(np.arange(5.0, 0, -1), 40)[0] / 10).tolist()
    valid_rows = [
        *enumerate(values),
        *[(7, values[7])] * 30,
        (None, values[0]),
        (8, values[9]),
    ]
    result_df = quantize_and_whiten(
        table(
            spark,
            valid_rows + [(-1, vector) for vector in INVALID_VECTORS],
            VECTOR_SCHEMA,
        )
    )
    assert_components_match_covariance(result_df, *zip(*valid_rows))


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS[:5], [[0.5, 0.25]] * 3])
def test_input_without_variance_returns_empty_result(spark, vectors):
    assert (
        quantize_and_whiten(
            table(spark, list(enumerate(vectors)), VECTOR_SCHEMA)
        ).collect()
        == []
    )


def test_deviation_is_null_on_int64_overflow(spark):
    result_df = quantize_and_whiten(
        table(spark, [(1, [1e9]), (2, [-1e9]), (3, [0.0])], VECTOR_SCHEMA)
    )
    assert [
        (row.vec_id, row.deviation) for row in result_df.orderBy("vec_id").collect()
    ] == [(1, None), (2, None), (3, 0)]


def test_job_matches_covariance_decomposition_on_sample_data(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    assert_components_match_covariance(
        queries.whitened_embeddings(spark, sample_dir),
        embeddings["vec_id"],
        embeddings["embedding"],
    )
