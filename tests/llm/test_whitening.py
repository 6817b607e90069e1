import numpy as np
import pytest

from revlens.llm.whitening import identity_error, whiten


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    return rng.normal(size=(300, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 100


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")


def test_projection_equals_that_of_numpy(spark, tmp_path, vectors):
    rows = [(i, v.tolist(), "an extra column") for i, v in enumerate(vectors)]
    odd = [(1000, None, ""), (1001, [], ""), (1002, [1.0] * 5 + [None], ""), (1003, [float("nan")] * 6, ""), (1004, [float("inf")] * 6, ""), (1005, [1.0], "")]
    found, fitted = whiten(table(spark, rows + odd), str(tmp_path), components=3)
    assert fitted.n == 300 and np.allclose(fitted.sums, vectors.sum(axis=0))
    got = {r["vec_id"]: r["whitened"] for r in found.collect()}
    assert sorted(got) == list(range(300))
    centred = vectors - vectors.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 300)
    want = (centred @ directions / np.sqrt(variances))[:, ::-1][:, :3]
    have = np.array([got[i] for i in range(300)])
    assert np.allclose(np.abs(have), np.abs(want), atol=1e-9)
    assert np.allclose(have.T @ have / 300, np.eye(3), atol=1e-9) and identity_error(found, 3) < 1e-9


def test_repeated_rows_count_and_directions_without_variance_are_left_out(spark, tmp_path):
    rows = [(1, [0.0, 7.0], ""), (1, [0.0, 7.0], ""), (None, [2.0, 7.0], ""), (3, [2.0, 7.0], "")]
    found, fitted = whiten(table(spark, rows), str(tmp_path))
    assert fitted.n == 4 and len(fitted.variances) == 1
    assert sorted(abs(r["whitened"][0]) for r in found.collect()) == pytest.approx([1.0] * 4)


def test_equal_vectors_have_no_direction(spark, tmp_path):
    found, fitted = whiten(table(spark, [(1, [3.0, 4.0], ""), (2, [3.0, 4.0], "")]), str(tmp_path))
    assert len(fitted.variances) == 0 and [r["whitened"] for r in found.collect()] == [[], []]


def test_no_usable_vector_gives_no_row(spark, tmp_path):
    found, fitted = whiten(table(spark, [(1, None, "")]), str(tmp_path))
    assert fitted is None and found.columns == ["vec_id", "embedding", "whitened"] and found.count() == 0
