"""Proxy audit, recalibration and policy backtest on small rows worked out by hand or by a plain calculation."""

import numpy as np
import pytest

from creditspark.operators.calibration import recalibrate
from creditspark.operators.policy import dual_threshold_policy, policy_backtest
from creditspark.operators.proxies import proxy_associations


# ---------------------------------------------------------------- proxies

def test_share_of_variance(spark):
    nan = float("nan")
    rows = [("a", -10, 1.0, 5.0, 1e9 + 1), ("a", -20, 3.0, 5.0, 1e9 + 1), ("b", -30, 5.0, 5.0, 1e9 + 2), ("b", -40, 7.0, None, 1e9 + 2),
            (None, -50, 9.0, 5.0, None), ("b", None, nan, nan, float("inf"))]
    table = spark.createDataFrame(rows, "kind string, born long, rising double, constant double, marker double")
    found = {(r[0], r[1]): tuple(r)[2:] for r in proxy_associations(table, ["rising", "constant", "marker"], ["kind"], ["born"]).collect()}
    assert found["rising", "kind"] == (4, pytest.approx(0.8))  # 16 of 20 lie between the two groups
    assert found["rising", "born"] == (5, pytest.approx(1.0))
    assert found["constant", "kind"] == (3, None) and found["constant", "born"] == (4, None)
    assert found["marker", "kind"] == (4, pytest.approx(1.0))  # a large mean does not blur small differences
    assert found["marker", "born"] == (4, pytest.approx(0.8))


def test_shares_against_numpy_and_under_rescaling(spark):
    random = np.random.default_rng(1)
    kinds, born = random.integers(0, 4, 400), random.normal(size=400)
    x = kinds * 0.3 + born + random.normal(size=400)
    rows = [(f"k{k}", f"o{k % 3 + i % 2}", float(b), float(v), float(-1e6 * v)) for i, (k, b, v) in enumerate(zip(kinds, born, x))]
    table = spark.createDataFrame(rows, "kind string, other string, born double, x double, scaled double")
    found = {(r[0], r[1]): r[3] for r in proxy_associations(table, ["x", "scaled"], ["kind", "other"], ["born"]).collect()}
    between = sum((kinds == k).sum() * (x[kinds == k].mean() - x.mean()) ** 2 for k in range(4))
    assert found["x", "kind"] == pytest.approx(between / ((x - x.mean()) ** 2).sum())
    assert found["x", "born"] == pytest.approx(np.corrcoef(x, born)[0, 1] ** 2)
    assert all(found["scaled", a] == pytest.approx(found["x", a]) for a in ("kind", "other", "born"))


def test_pairs_without_applicants_are_listed(spark):
    table = spark.createDataFrame([(None, None, 1.0)], "kind string, born double, x double")
    for rows in (table, table.limit(0)):
        found = sorted(tuple(r) for r in proxy_associations(rows, ["x"], ["kind"], ["born"]).collect())
        assert found == [("x", "born", 0, None), ("x", "kind", 0, None)]


# ---------------------------------------------------------- recalibration

def pooled(rows):
    """Scores and outcomes in order, neighbours merged while they fall."""
    blocks = []
    for p in sorted({p for p, _ in rows}):
        y = [outcome for score, outcome in rows if score == p]
        blocks.append([[p], sum(y), len(y)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            scores, bad, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + bad, blocks[-1][2] + n]
    return {p: bad / n for scores, bad, n in blocks for p in scores}


def test_recalibration_pools_falling_neighbours(spark):
    random = np.random.default_rng(2)
    rows = [("m", p, int(random.random() < p * 0.6)) for p in (random.integers(0, 60, 900) / 64).tolist()]
    rows += [("by hand", 0.1, 0), ("by hand", 0.2, 1), ("by hand", 0.3, 0), ("by hand", 0.4, 1), ("one", 0.5, 1)]
    squared = [("squared", p * p, y) for m, p, y in rows if m == "m"]
    found = recalibrate(spark.createDataFrame(rows + squared, "model_key string, p double, y int")).collect()
    got = {(r["model_key"], r["pd_score"]): r["calibrated_pd"] for r in found}
    for model in ("m", "by hand", "one", "squared"):
        own = [(p, y) for m, p, y in rows + squared if m == model]
        want = pooled(own)
        assert {p: v for (m, p), v in got.items() if m == model} == pytest.approx(want)
        assert sum(r["calibrated_pd"] * r["row_count"] for r in found if r["model_key"] == model) == pytest.approx(sum(y for _, y in own))
    assert [got["by hand", p] for p in (0.1, 0.2, 0.3, 0.4)] == pytest.approx([0, 0.5, 0.5, 1])
    assert recalibrate(spark.createDataFrame([], "model_key string, p double, y int")).count() == 0


# --------------------------------------------------------------- backtest

def test_backtest_uses_earlier_months_only(spark):
    random = np.random.default_rng(3)
    rows = [(f"2025-0{m}", float(p), int(random.random() < p * 0.3)) for m in range(1, 5) for p in random.random(300)]
    rows += [("2025-05", 0.99, 1)] * 3  # nobody can be approved
    table = spark.createDataFrame(rows, "month string, p double, y int")
    found = {r["month"]: r for r in policy_backtest(table, "month").collect()}
    assert sorted(found) == ["2025-02", "2025-03", "2025-04", "2025-05"]
    for month, row in found.items():
        policy = dual_threshold_policy(table.where(table.month < month)).first()
        a, r = policy["auto_approve_threshold"], policy["manual_review_threshold"]
        assert (row["auto_approve_threshold"], row["manual_review_threshold"]) == (a, r)
        own = [(p, y) for m, p, y in rows if m == month]
        approved, reviewed = [y for p, y in own if p < a], [y for p, y in own if a <= p < r]
        taken = int(len(reviewed) * 0.35)
        assert row["applicant_count"] == len(own) and row["approval_rate"] == pytest.approx((len(approved) + taken) / len(own))
        if approved:
            bad = (sum(approved) + taken * sum(reviewed) / max(len(reviewed), 1)) / (len(approved) + taken)
            assert row["bad_rate"] == pytest.approx(bad) and row["within_limits"] == (row["approval_rate"] >= 0.35 and bad <= 0.12)
    assert found["2025-05"]["bad_rate"] is None and found["2025-05"]["within_limits"] is False
    cut = {r["month"]: r for r in policy_backtest(table.where("month < '2025-04'"), "month").collect()}
    assert cut == {month: found[month] for month in cut} and len(cut) == 2


def test_backtest_without_a_feasible_policy(spark):
    table = spark.createDataFrame([("2025-01", 0.5, 1), ("2025-02", 0.5, 0)], "month string, p double, y int")
    assert [tuple(r) for r in policy_backtest(table, "month").collect()] == [("2025-02", None, None, 1, None, None, None)]
