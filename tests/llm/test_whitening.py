"""Compare the incremental eigendecomposition with that of the full covariance matrix, using synthetic vectors."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lossbook.llm.spectra import Spectrum, secular_roots
from lossbook.llm.whitening import (
    fit_whitening,
    identity_error,
    whiten,
    whiten_embeddings,
)
from tests.llm.corpora import has_clashing_columns, with_clashing_columns


def assert_spectrum_matches(spectrum: Spectrum, rows: np.ndarray) -> None:
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    tolerance = 1e-12 * max(np.abs(scatter).max(), 1)
    assert spectrum.count == len(rows) and np.allclose(
        spectrum.mean, rows.mean(axis=0), 1e-12, 1e-9
    )
    assert np.abs(spectrum.values - np.linalg.eigvalsh(scatter)).max() <= tolerance
    assert (
        np.abs(scatter @ spectrum.axes - spectrum.axes * spectrum.values).max()
        <= tolerance
    )
    assert (
        np.abs(spectrum.axes.T @ spectrum.axes - np.eye(rows.shape[1])).max() <= 1e-12
    )


def table(spark, rows: list, partitions: int = 3):
    rows = spark.sparkContext.parallelize(list(enumerate(rows)), partitions)
    return spark.createDataFrame(rows, "vec_id long, vector array<double>")


def test_finds_secular_roots_near_poles():
    poles = np.array([0, 1e-9, 1, 1 + 1e-13, 1e6])
    weights = np.array([1e-7, 1, 1e-8, 3, 1e-5])
    roots, gaps = secular_roots(poles, weights**2)
    assert np.allclose(
        roots,
        np.linalg.eigvalsh(np.diag(poles) + np.outer(weights, weights)),
        1e-9,
        1e-9,
    )
    assert (np.diag(gaps) < 0).all() and (np.diag(gaps, 1) > 0).all()


@settings(max_examples=300, deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 25), st.integers(1, 7)),
        elements=st.integers(-2, 2),
    ),
    st.integers(1, 6),
    st.sampled_from([1, 1000, 10**6]),
)
def test_spectrum_is_independent_of_partitioning_including_repeated_and_zero_eigenvalues(
    rows, block_size, scale
):
    rows = rows.astype(np.float64)
    rows[:, 0] *= scale
    partial_spectra = [Spectrum.empty(rows.shape[1]) for _ in range(3)]
    for i, start in enumerate(range(0, len(rows), block_size)):
        partial_spectra[i % 3].add_rows(rows[start : start + block_size])
    partial_spectra[1].merge(partial_spectra[2])
    partial_spectra[1].merge(partial_spectra[0])
    assert_spectrum_matches(partial_spectra[1], rows)


def test_repeated_single_row_updates_preserve_double_precision():
    rows = np.random.default_rng(0).normal(size=(3000, 24)) * np.logspace(-4, 3, 24)
    spectrum = Spectrum.empty(24)
    for row in rows:
        spectrum.add_rows(row[None])
    assert_spectrum_matches(spectrum, rows)


@pytest.mark.parametrize("partitions", [1, 8, 70])
def test_fit_matches_covariance_eigendecomposition_with_large_mean(spark, partitions):
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) * 50) + 10**9
    model = fit_whitening(table(spark, rows.tolist(), partitions), 5)
    variances, eigenvectors = np.linalg.eigh(np.cov((rows - 10**9).T, bias=True))
    assert (
        np.allclose(model.variances, variances[::-1][:5], 1e-12) and model.count == 300
    )
    assert np.allclose(
        np.abs(model.axes.T @ eigenvectors[:, ::-1][:, :5]), np.eye(5), 0, 1e-8
    )
    assert math.isclose(model.total_variance, variances.sum(), rel_tol=1e-9)


def test_handles_edge_case_rows_and_equal_variances(spark):
    valid_vectors = [[2.0, 0.0, 0.0], [-2.0], [0.0, 2.0], [0.0, -2.0], [], []]
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, 2.0, 3.0, math.inf]]
    df = with_clashing_columns(
        table(spark, valid_vectors + invalid_vectors, 12), "part", "whitened", "parent"
    )
    model = fit_whitening(df, 4)
    assert (
        model.count == 6
        and np.allclose(model.variances, [4 / 3, 4 / 3])
        and identity_error(df, model) < 1e-12
    )
    actual = whiten(df, model).orderBy("vec_id").collect()
    assert (
        has_clashing_columns(actual)
        and [row.whitened for row in actual[6:]] == [None] * 4
    )
    assert np.allclose(
        [math.hypot(*row.whitened) for row in actual[:6]], [3**0.5] * 4 + [0, 0]
    )
    assert math.isclose(
        identity_error(table(spark, [[4.0], [-4.0], [0.0, 4.0], [0.0, -4.0]]), model), 5
    )


@pytest.mark.parametrize("rows", [[], [None], [[]], [[0.25, 0.5]] * 3])
def test_zero_variance_produces_no_components(spark, tmp_path, rows):
    table(spark, rows).toDF("vec_id", "embedding").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whiten_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "far", [2**31, 3_037_000_192, 3_037_000_704, 2**32, 2**32 + 512, 2**40]
)
def test_deviation_is_exact_within_bigint_range_and_null_on_overflow(
    spark, tmp_path, far
):
    # With two vectors, each deviation equals their squared distance. It overflows bigint from the third `far` value on.
    rows = [(0, [0.0, 1 / 256]), (1, [far / 256])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    deviations = {
        row.deviation for row in whiten_embeddings(spark, str(tmp_path)).collect()
    }
    assert deviations == {far**2 + 1 if far**2 + 1 < 2**63 else None}


def test_job_fits_on_distinct_vectors_and_whitens_all_valid_rows(
    spark, data_root, tmp_path
):
    sample = pq.read_table(data_root / "sf0.01" / "embeddings.parquet")[
        "embedding"
    ].to_pylist()
    sample += [sample[0]] * 200
    embeddings = table(spark, [*sample, None, [math.nan] * 64]).toDF(
        "vec_id", "embedding"
    )
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = whiten_embeddings(spark, str(tmp_path))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    ordered = result.orderBy("vec_id", "component").toArrow()
    actual = {
        name: ordered[name].to_numpy().reshape(len(sample), 4)
        for name in result.columns
    }

    vectors = np.floor(np.array(sample) * 256).astype(np.int64)
    unique_vectors = np.unique(vectors, axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    whitened = (
        (vectors - unique_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    )[:, ::-1][:, :4]
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(unique_vectors)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(unique_vectors) * vectors - unique_vectors.sum(axis=0)) ** 2).sum(
            axis=1
        )
    ).all()
    assert np.allclose(
        actual["whitened"],
        whitened * np.sign(whitened[0] * actual["whitened"][0]),
        0,
        1e-10,
    )
    assert np.allclose(
        actual["explained"], variances[::-1][:4] / variances.sum(), 1e-12, 0
    )
    assert (actual["identity_error"] < 1e-12).all()
