"""Whitening against NumPy's own eigenvectors and exact integer sums."""

import numpy as np
import pytest

from tarn.llm import queries, whitening


def expected_fit(vectors, scale):
    x = np.unique(np.floor(scale * np.array(vectors, float)), axis=0)
    covariance = np.cov(x.T, bias=True).reshape(x.shape[1], -1)
    values, columns = np.linalg.eigh(covariance)
    return x, values[::-1], columns[:, ::-1]


def test_factor_and_rotations_match_numpy():
    rng = np.random.default_rng(3)
    for width, rank in [(1, 1), (2, 2), (7, 3), (40, 40), (41, 20)]:
        a = rng.normal(size=(width, rank)) * 10.0 ** rng.integers(-3, 3, rank)
        matrix = a @ a.T
        factor = whitening.pivoted_cholesky(matrix)
        assert factor.shape[1] == rank and np.allclose(factor @ factor.T, matrix, rtol=0, atol=1e-12 * matrix.max())
        order = np.argsort([np.flatnonzero(np.abs(row) > 0).max(initial=-1) for row in factor], kind="stable")
        assert (np.triu(factor[order[:rank]], 1) == 0).all()
        columns = whitening.rotated_columns(factor)
        found = np.sort((columns**2).sum(axis=0))[::-1][:rank]
        assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-12 * matrix.max())
        assert np.allclose(columns @ columns.T, matrix, rtol=0, atol=1e-12 * matrix.max())
    assert whitening.pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) * [9, 5, 3, 1, 0.5, 0.1] + 1000).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(i, vectors[0]) for i in range(300, 500)]  # one vector is a third of all rows
    # Made-up odd rows: nulls, gaps, other lengths, a key that is missing.
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6), (904, []), (905, [1.0]),
           (None, vectors[1])]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id bigint, embedding array<double>, whitened string")
    model = whitening.fit_whitening(table, components=4)
    x, values, columns = expected_fit(vectors, 256)
    assert model.count == len(x) == 300 and model.sums.tolist() == x.sum(axis=0).astype(int).tolist()
    assert np.allclose(model.variances, values[:4], rtol=1e-10) and model.identity_error < 1e-9
    assert np.allclose(np.abs((model.components * columns[:, :4]).sum(axis=0)), 1, atol=1e-12)
    found = whitening.whiten(table, model).collect()
    assert len(found) == 501 and sum(r["vec_id"] is None for r in found) == 1
    for r in found:
        whole = [int(np.floor(256 * c)) for c in vectors[1 if r["vec_id"] is None else r["vec_id"] if r["vec_id"] < 300 else 0]]
        assert int(r["deviation"]) == sum((300 * w - s) ** 2 for w, s in zip(whole, model.sums.tolist()))
        want = (np.array(whole) - x.mean(axis=0)) @ columns[:, :4] / np.sqrt(values[:4])
        assert np.allclose(np.abs(r["whitened"]), np.abs(want), atol=1e-7)


def test_large_entries_and_missing_variance(spark):
    table = lambda rows: spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")
    assert whitening.fit_whitening(table([])) is None and whitening.fit_whitening(table([None])) is None
    same = table([[1.0, 2.0]] * 3)
    model = whitening.fit_whitening(same)
    assert len(model.variances) == 0 and [r["whitened"] for r in whitening.whiten(same, model).collect()] == [[], [], []]
    far = table([[1e12, 0.0, 1.0], [-1e12, 1.0, 1.0], [0.0, 5.0, 1.0]])
    model = whitening.fit_whitening(far)
    assert len(model.variances) == 1 and model.identity_error < 1e-9  # the other direction is lost in rounding
    assert [int(r["deviation"]) for r in whitening.whiten(far, model).collect()][0] == sum(
        (3 * w - s) ** 2 for w, s in zip([256 * 10**12, 0, 256], [0, 6 * 256, 3 * 256]))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_gives_four_components_of_every_vector(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    valid = {r[0]: r[1] for r in rows if r[1] is not None and all(c is not None and np.isfinite(c) for c in r[1])}
    x, values, columns = expected_fit(list(valid.values()), 256)
    found = queries.whitened_vectors(spark, data_dir).collect()
    assert sorted((r["vec_id"], r["component"]) for r in found) == sorted((i, c) for i in valid for c in range(1, 5))
    for r in found:
        e, c = values[r["component"] - 1], columns[:, r["component"] - 1]
        want = (np.floor(256 * np.array(valid[r["vec_id"]], float)) - x.mean(axis=0)) @ c / np.sqrt(e)
        assert abs(r["whitened"]) == pytest.approx(abs(want), abs=1e-6)
        assert (r["n"], r["explained"]) == (len(x), pytest.approx(e / values.sum())) and r["identity_error"] < 1e-9
