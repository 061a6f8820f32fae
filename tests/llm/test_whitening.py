"""Whitening against a direct solution, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from quarry.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, whitened string"


def _expected(rows):
    """Id, grid vector; then count, sums, eigenvalues and eigenvectors of the different grid vectors."""
    kept = [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    width = max(len(v) for _, v in kept)
    grid = [(i, [math.floor(256 * float(np.float32(c))) for c in v] + [0] * (width - len(v))) for i, v in kept]
    different = np.array(sorted({tuple(x) for _, x in grid}))
    centred = different - different.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(different))
    return grid, len(different), different.sum(axis=0), values[::-1], directions[:, ::-1]


def _job(spark, monkeypatch, rows):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)
    monkeypatch.setattr(jobs, "read_table", lambda *_: table)
    return jobs.whitened_vectors_job(spark, "")


@pytest.mark.parametrize("width", [3, 40])
def test_equals_direct_solution(spark, monkeypatch, width):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, width)) * np.linspace(1.5, 0.5, width)).tolist()
    rows = list(enumerate(vectors + vectors[:50] + [vectors[0]] * 30))
    rows += [(1000, None), (1001, []), (1002, [None] * width), (1003, [math.nan] * width), (1004, [math.inf] * width)]
    rows += [(1005, [0.0] * width), (1006, [0.5]), (5, vectors[7]), (None, vectors[8])]
    grid, n, sums, values, directions = _expected(rows)
    got = _job(spark, monkeypatch, rows).collect()
    k = min(4, width)
    assert len(got) == len(grid) * k
    assert {r.n for r in got} == {n} and all(r.identity_error < 1e-10 for r in got)
    for part in range(k):
        own = sorted((r.vec_id or -1, r.deviation, r.whitened) for r in got if r.component == part + 1)
        want = [
            (-1 if i is None else i or -1, int(((n * np.array(x) - sums) ** 2).sum()),
             (np.array(x) - sums / n) @ directions[:, part] / math.sqrt(values[part]))
            for i, x in grid
        ]
        sign = np.sign(sum(a * b for (_, _, a), (_, _, b) in zip(own, sorted(want), strict=True)))
        for a, b in zip(own, sorted(want, key=lambda w: (w[0], w[1], sign * w[2])), strict=True):
            assert a[:2] == b[:2] and abs(a[2] - sign * b[2]) < 1e-9
        assert all(math.isclose(r.explained, values[part] / values.sum(), rel_tol=1e-9) for r in got if r.component == part + 1)


def test_few_directions_are_left(spark, monkeypatch):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [0.0, 1.0, 0.0])]
    assert {r.component for r in _job(spark, monkeypatch, rows).collect()} == {1}  # two different vectors
    assert _job(spark, monkeypatch, rows[1:]).collect() == []  # no variance
    assert _job(spark, monkeypatch, [(1, None)]).collect() == []
    assert _job(spark, monkeypatch, []).collect() == []


def test_deviation_beyond_a_long_is_null(spark, monkeypatch):
    rows = [(1, [3e16, 1.0]), (2, [-3e16, 2.0]), (3, [0.0, 1.0])]
    assert [r.deviation for r in _job(spark, monkeypatch, rows).where("component = 1").orderBy("vec_id").collect()][:2] == [None, None]


@pytest.mark.parametrize("spectrum", [np.ones(80), np.linspace(1.05, 1, 80), 10.0 ** -np.arange(80), np.r_[1e6, np.ones(79)]])
def test_directions_of_hard_spectra(spectrum):
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.standard_normal((80, 80)))[0]
    matrix = (basis * spectrum) @ basis.T
    values, directions = whitening.leading_directions(lambda q: matrix @ q, 80, 4)
    assert np.allclose(values, np.sort(spectrum)[::-1][:4], rtol=1e-9, atol=1e-12 * spectrum.max())
    assert np.abs(matrix @ directions - directions * values).max() <= 1e-12 * spectrum.max()
    assert np.allclose(directions.T @ directions, np.eye(4))
