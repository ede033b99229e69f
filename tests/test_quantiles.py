"""Exact quantiles against numpy, on values that equal-width bins part badly."""

import numpy as np
import pytest

from creditspark.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]


@pytest.fixture(scope="module")
def groups():
    random = np.random.default_rng(5)
    return {
        "even": [4.0, 1.0, 3.0, 2.0], "one": [7.5], "equal": [3.0] * 9, "two": [1.0, 2.0],
        "normal": list(random.normal(size=999)), "ties": [float(x) for x in random.integers(0, 5, 500)],
        "heavy tail": list(np.exp(random.normal(size=800) * 40)),
        "outlier": [*random.normal(size=300), 1e300, -1e300], "tiny": [0.0, 5e-324, 1e-323, 1.5e-323]}


@pytest.mark.parametrize("n_bins", [20, 256])
def test_against_numpy(spark, groups, n_bins):
    rows = [(g, float(x), "other") for g, values in groups.items() for x in values] + [("even", None, "x"), ("none", None, "x")]
    df = spark.createDataFrame(rows, "g string, v double, value string")
    got = {(r["g"], r["qi"]): r for r in exact_quantiles(df, ["g"], "v", PROBS, n_bins).collect()}
    assert set(got) == {(g, i) for g in groups for i in range(len(PROBS))}
    for (g, i), r in got.items():
        assert r["m"] == len(groups[g])
        assert r["value"] == pytest.approx(np.quantile(groups[g], PROBS[i]), rel=1e-12, abs=1e-12), (g, PROBS[i])


def test_infinite_values_are_the_outermost(spark):
    inf = float("inf")
    df = spark.createDataFrame([(x,) for x in (inf, -inf, 1.0, 2.0, 3.0, 9.0, float("nan"))], "v double")
    assert [r["value"] for r in exact_quantiles(df, [], "v", [0.0, 0.5]).orderBy("qi").collect()] == [-inf, 3.0]


def test_counted_rows_and_null_groups(spark):
    df = spark.createDataFrame([(None, 1.0, 3), (None, 2.0, 1), (1, 5.0, 1), (1, 6.0, 10**12)], "g int, v double, row_count long")
    got = {r["g"]: (r["m"], r["value"]) for r in exact_quantiles(df, ["g"], "v", [0.5]).collect()}
    assert got == {None: (4, 1.0), 1: (10**12 + 1, 6.0)}


def test_no_values(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "v double"), [], "v", [0.5]).count() == 0
