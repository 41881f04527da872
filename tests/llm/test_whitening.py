import math

import numpy as np

from airshed.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<double>, n long, x string"


def _frame(spark, rows):
    return spark.createDataFrame([(i, v, 7, "x") for i, v in rows], SCHEMA)


def test_equal_to_a_direct_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    plain = rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0] + 1  # the last dimension is constant
    plain[:, 4] = plain[:, 0] + plain[:, 1]  # and one depends on others, nearly
    rows = [(i, v.tolist()) for i, v in enumerate(plain)] + [(900 + i, plain[0].tolist()) for i in range(50)]
    frame = _frame(spark, rows).repartition(5)
    got = {(r["vec_id"], r["component"]): r for r in whiten(frame, fit_whitening(frame)).collect()}
    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    distinct = np.unique(list(x.values()), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(rows)
    for (i, component), row in got.items():
        value, direction = variances[-component], directions[:, -component]
        assert math.isclose(abs(row["whitened"]), abs((x[i] - sums / n) @ direction) / math.sqrt(value), abs_tol=1e-9)
        assert math.isclose(row["explained"], value / variances.sum(), rel_tol=1e-10)
        assert (row["n"], row["deviation"]) == (n, sum(int(d) ** 2 for d in n * x[i] - sums))
        assert row["identity_error"] < 1e-9
    for component in range(1, 5):  # one sign for all rows
        signs = {np.sign(row["whitened"]) * np.sign((x[i] - sums / n) @ directions[:, -c]) for (i, c), row in got.items() if c == component}
        assert len(signs - {0.0}) == 1


def test_odd_rows(spark):
    usable = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [0.0, 1.0]), (3, [-0.0, 0.5])]
    odd = [(4, None), (5, []), (6, [None, 1.0]), (7, [math.nan, 1.0]), (8, [math.inf, 1.0]), (9, [1.0, 2.0, 3.0])]
    frame = _frame(spark, usable + odd)
    rows = whiten(frame, fit_whitening(frame)).collect()
    assert sorted((r["vec_id"] or 0, r["component"], r["n"]) for r in rows) == [(0, 1, 3), (0, 2, 3), (1, 1, 3), (1, 1, 3), (1, 2, 3), (1, 2, 3), (3, 1, 3), (3, 2, 3)]


def test_no_variance(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        frame = _frame(spark, rows)
        assert fit_whitening(frame) is None
        assert whiten(frame, None).collect() == []


def test_a_deviation_beyond_a_long_is_null(spark):
    frame = _frame(spark, [(1, [1e7, 1.0]), (2, [-1e7, 0.0])])
    rows = whiten(frame, fit_whitening(frame)).collect()
    assert [r["deviation"] for r in rows] == [None] * len(rows) and rows
