"""Hand-checkable cases: ten scored rows whose metrics follow from the definitions."""

import math

import pytest

from creditspark.operators import metrics as M
from creditspark.operators import policy as P
from creditspark.operators.decision_log import decision_tier_expr

Y = [0, 0, 0, 1, 0, 0, 1, 0, 1, 1]
PS = [0.05, 0.10, 0.15, 0.15, 0.30, 0.35, 0.50, 0.70, 0.70, 1.00]


@pytest.fixture(scope="module")
def ten(spark):
    rows = [("m", str(i + 1), i + 1, p, y) for i, (p, y) in enumerate(zip(PS, Y))]
    return spark.createDataFrame(rows, "model_key string, request_id string, SK_ID_CURR long, p double, y int")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_rank_metrics(ten):
    r = one(M.ranking_summary(ten))
    assert r["roc_auc"] == pytest.approx(0.791667, abs=1e-6)
    assert r["average_precision"] == pytest.approx(0.729167, abs=1e-6)
    assert r["ks_statistic"] == pytest.approx(0.583333, abs=1e-6)
    assert r["ks_threshold"] == 0.5


def test_probability_metrics(ten):
    assert one(M.brier_score(ten))["brier_score"] == pytest.approx(0.18)
    assert one(M.log_loss(ten))["log_loss"] == pytest.approx(0.525755, abs=1e-6)
    assert one(M.calibration_error(ten))["ece"] == pytest.approx(0.22)


def test_top_decile(ten):
    r = one(M.top_decile_lift(ten))
    assert r["top_n"] == 1
    assert r["top_decile_capture_rate"] == pytest.approx(0.25)
    assert r["top_decile_lift"] == pytest.approx(2.5)


def test_confusion_and_cost(ten):
    c = one(M.confusion_metrics(ten, 0.5))
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (5, 1, 1, 3)
    o = one(M.optimal_threshold(ten))
    assert o["optimal_threshold"] == pytest.approx(0.11)
    assert o["business_cost"] == 4.0
    cells = M.confusion_matrix(ten, 0.5).collect()
    assert sum(r["count"] for r in cells) == 10 and len(cells) == 4


def test_tiers(ten):
    tiers = [r[0] for r in ten.orderBy("SK_ID_CURR").select(decision_tier_expr("p")).collect()]
    assert tiers == ["AUTO_APPROVE"] * 2 + ["MANUAL_REVIEW"] * 3 + ["AUTO_DECLINE"] * 5


def test_tier_of_nan_and_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (float("inf"),)], "p double")
    assert {r[0] for r in df.select(decision_tier_expr("p")).collect()} == {"AUTO_DECLINE"}


def test_lgd_sensitivity(ten):
    rows = sorted(P.lgd_sensitivity(ten.drop("model_key")).collect(), key=lambda r: r["lgd_assumption"])
    assert [r["approved_count"] for r in rows] == [2, 2, 2]
    assert [round(r["expected_portfolio_loss"], 6) for r in rows] == [0.0525, 0.0675, 0.09]
    assert all(r["actual_portfolio_loss"] == 0 for r in rows)


def test_one_class_metrics_are_null(spark):
    df = spark.createDataFrame([("m", 1, 0.2, 0), ("m", 2, 0.4, 0)], "model_key string, SK_ID_CURR long, p double, y int")
    r = one(M.ranking_summary(df))
    assert r["roc_auc"] is None and r["ks_statistic"] is None and r["average_precision"] is None


def test_infeasible_policy_is_empty(spark):
    df = spark.createDataFrame([(i, 0.99, i % 2) for i in range(50)], "SK_ID_CURR long, p double, y int")
    assert P.dual_threshold_policy(df).count() == 0
    assert P.policy_frontier(df).count() == 0


def test_auc_matches_pairwise_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = [("a" if i % 3 else "b", i, rng.choice([0.1, 0.2, 0.25, 0.5, 0.9]), int(rng.random() < 0.4))
            for i in range(300)]
    df = spark.createDataFrame(rows, "model_key string, SK_ID_CURR long, p double, y int")
    got = {r["model_key"]: r["roc_auc"] for r in M.roc_auc(df).collect()}
    for key in ("a", "b"):
        pos = [p for k, _, p, y in rows if k == key and y == 1]
        neg = [p for k, _, p, y in rows if k == key and y == 0]
        pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert got[key] == pytest.approx(pairs / (len(pos) * len(neg)))


def test_metrics_survive_repartitioning(ten):
    a = one(M.ranking_summary(ten))
    b = one(M.ranking_summary(ten.repartition(7)))
    assert a == b


def test_frontier_approval_never_falls(spark):
    import random
    rng = random.Random(3)
    df = spark.createDataFrame([(i, rng.random(), int(rng.random() < 0.2)) for i in range(500)],
                               "SK_ID_CURR long, p double, y int")
    rates = [r["approval_rate"] for r in P.policy_frontier(df).orderBy("threshold").collect()]
    assert rates == sorted(rates)
    assert not math.isnan(rates[-1])


@pytest.fixture(scope="module")
def two_groups(spark):
    """Ten safe applicants of group A and ten riskier ones of group B, none of whom defaults."""
    return spark.createDataFrame([(p, 0, g) for g, p in (("A", 0.05), ("B", 0.25)) for _ in range(10)],
                                 "p double, y int, region string")


@pytest.mark.parametrize("floor, least_size, pair, cost", [
    (0.0, 5, (0.1, 0.2), 0.225),   # approve A alone: 10 x 0.05 x 0.45
    (0.6, 5, (0.1, 0.3), 0.9875),  # review B too: half of it approved at 0.1125 each, and 10 reviews at 0.02
    (0.8, 5, (0.3, 0.4), 1.35),    # half of B is too few against 75 % overall, so approve everyone
    (0.8, 11, (0.1, 0.2), 0.225),  # both groups are too small to count
])
def test_fairness_floor_changes_the_chosen_pair(two_groups, floor, least_size, pair, cost):
    grid = [0.1, 0.2, 0.3, 0.4]
    r = one(P.fair_dual_threshold_policy(two_groups, ["region"], review_approval_rate=0.5, min_disparate_impact=floor,
                                         min_group_size=least_size, grid=grid))
    assert (r["auto_approve_threshold"], r["manual_review_threshold"]) == pytest.approx(pair)
    assert r["total_policy_cost"] == pytest.approx(cost)


def test_fairness_tradeoff_of_two_groups(two_groups):
    rows = P.fairness_tradeoff(two_groups, ["region"], min_group_size=5, grid=[0.1, 0.3]).orderBy("threshold").collect()
    assert [tuple(r) for r in rows] == [pytest.approx((0.1, 0.225, 0.5, 0.0)), pytest.approx((0.3, 1.35, 1.0, 1.0))]
