"""Tree attributions against brute-force Shapley values, and reason-code rules."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditspark.functions.reasons import reason_by_keyword, reason_by_mapper
from creditspark.operators.explain import (TreeEnsemble, attribute, fixed_tree, keyword_codes_expr,
                                           reason_codes_expr)


def cond_expectation(tree, x, known, j):
    """E[f | x_S] with the path-dependent (cover-weighted) rule, for one tree."""
    if tree.left[j] < 0:
        return tree.value[j]
    f = tree.feature[j]
    l, r = tree.left[j], tree.right[j]
    if f in known:
        return cond_expectation(tree, x, known, l if x[f] <= tree.threshold[j] else r)
    return (tree.cover[l] * cond_expectation(tree, x, known, l)
            + tree.cover[r] * cond_expectation(tree, x, known, r)) / tree.cover[j]


def brute_shap(tree, x):
    n = tree.n_features
    phi = np.zeros(n)
    for i in range(n):
        others = [k for k in range(n) if k != i]
        for size in range(n):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
                v = sum(cond_expectation(tree, x, set(s) | {i}, r) - cond_expectation(tree, x, set(s), r)
                        for r in tree.roots)
                phi[i] += w * v
    return phi


@pytest.mark.parametrize("x,expected", [((0.2, 1), (1.425, -0.525)), ((0.2, 3), (1.725, 0.175)),
                                        ((0.9, 1), (-0.95, -0.15)), ((0.9, 3), (-1.15, 0.05))])
def test_fixed_tree_closed_form(x, expected):
    t = fixed_tree()
    assert t.expected_value() == pytest.approx(0.1)
    phi = t.shap_values(np.array(x, dtype=float))
    assert phi == pytest.approx(expected)
    assert t.expected_value() + phi.sum() == pytest.approx(t.predict_margin(np.array(x, dtype=float)))


def random_ensemble(rng, n_features=4, depth=3, trees=3):
    left, right, feat, thr, val, cover, roots = [], [], [], [], [], [], []

    def build(d, c):
        i = len(left)
        left.append(-1); right.append(-1); feat.append(-1); thr.append(0.0); val.append(0.0); cover.append(c)
        if d == depth:
            val[i] = rng.normal()
            return i
        feat[i] = int(rng.integers(n_features)); thr[i] = float(rng.random())
        share = float(rng.uniform(0.2, 0.8))
        left[i] = build(d + 1, c * share)
        right[i] = build(d + 1, c * (1 - share))
        return i

    for _ in range(trees):
        roots.append(build(0, 100.0))
    return TreeEnsemble(roots, np.array(left), np.array(right), np.array(feat), np.array(thr), np.array(val),
                        np.array(cover), n_features)


def test_random_trees_match_brute_force():
    rng = np.random.default_rng(11)
    for _ in range(5):
        t = random_ensemble(rng)
        x = rng.random(4)
        phi = t.shap_values(x)
        assert phi == pytest.approx(brute_shap(t, x), abs=1e-9)
        assert t.expected_value() + phi.sum() == pytest.approx(t.predict_margin(x))


def test_attribute_on_executors(spark):
    df = spark.createDataFrame([(1, [0.2, 1.0]), (2, [0.9, 3.0])], "SK_ID_CURR long, x array<double>")
    rows = {r["SK_ID_CURR"]: r for r in attribute(df, fixed_tree(), "x").collect()}
    assert rows[1]["attributions"] == pytest.approx([1.425, -0.525])
    assert rows[2]["margin"] == -1.0 and rows[2]["base_value"] == pytest.approx(0.1)


def test_reason_codes_rules(spark):
    names = F.array(F.lit("EXT_SOURCE_1"), F.lit("EXT_SOURCE_2"), F.lit("AMT_ANNUITY"), F.lit("X"),
                    F.lit("DAYS_BIRTH"), F.lit("AMT_CREDIT"), F.lit("AMT_GOODS_PRICE"))
    df = spark.createDataFrame([([0.5, -0.5, 0.3, 1e-7, 0.2, -0.1, 0.05],), ([1e-9] * 7,), (None,), ([1.0],)],
                               "v array<double>")
    got = [r[0] for r in df.select(reason_codes_expr(names, F.col("v"))).collect()]
    assert got[0] == ["External Credit Bureau Score (INCREASED RISK)", "External Credit Bureau Score (DECREASED RISK)",
                      "Debt Burden (Annuity) (INCREASED RISK)", "Applicant Age Profile (INCREASED RISK)",
                      "Total Credit Amount Requested (DECREASED RISK)"]
    assert got[1] == ["Base risk profile"]
    assert got[2] == [] and got[3] == []


def test_keyword_rules_ignore_case(spark):
    names = ["inst_DAYS_PAST_DUE_mean", "CREDIT_TO_INCOME_RATIO", "cc_SK_DPD_max", "AGE_YEARS", "num__EXT_SOURCE_3",
             "bureau_AMT_CREDIT_SUM_mean", "OWN_CAR_FLAG"]
    df = spark.createDataFrame([(n,) for n in names] + [(n.lower(),) for n in names], "f string")
    rows = df.select("f", reason_by_keyword(F.col("f")).alias("r")).collect()
    by = {}
    for r in rows:
        by.setdefault(r["f"].lower(), set()).add(r["r"])
    assert all(len(v) == 1 for v in by.values())
    assert by["cc_sk_dpd_max"] == {"Historical Payment Behavior"}
    assert by["credit_to_income_ratio"] == {"Total Credit Amount Requested"}
    assert by["age_years"] == {"Applicant Age Profile"}
    mapped = df.select(reason_by_mapper(F.col("f"))).collect()
    assert mapped[4][0] == "External Credit Bureau Score"


def test_keyword_codes_dedupe_after_top5(spark):
    names = F.array(*[F.lit(n) for n in ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]])
    df = spark.createDataFrame([([0.3, 0.2, 0.0],)], "v array<double>")
    assert df.select(keyword_codes_expr(names, F.col("v"))).first()[0] == [
        "External Credit Bureau Score (INCREASED RISK)", "External Credit Bureau Score (DECREASED RISK)"]


def test_batch_form_equals_recursive_form():
    rng = np.random.default_rng(5)
    for _ in range(5):
        t = random_ensemble(rng, n_features=5, depth=4, trees=4)
        X = rng.random((40, 5))
        batch = t.shap_values_batch(X)
        for k in range(len(X)):
            assert batch[k] == pytest.approx(t.shap_values(X[k]), abs=1e-9)
        assert t.predict_margin_batch(X) == pytest.approx([t.predict_margin(x) for x in X])
