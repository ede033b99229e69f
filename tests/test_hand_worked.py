"""Reports over small tables whose results are worked out by hand."""

import json
import math

import pytest
from pyspark.sql import functions as F

from creditspark.operators import decision_log as DL
from creditspark.operators import explain as EX
from creditspark.operators import features as FE
from creditspark.operators import metrics as M
from creditspark.operators import monitoring as MO
from creditspark.operators import policy as P
from creditspark.operators import preprocess as PP
from creditspark.operators.splits import split_summary
from creditspark.plans import explanations, portfolio

OUTCOMES = [0, 0, 0, 1, 0, 0, 1, 0, 1, 1]
SCORES = [0.05, 0.10, 0.15, 0.15, 0.30, 0.35, 0.50, 0.70, 0.70, 1.00]


@pytest.fixture(scope="module")
def ten(spark):
    rows = [("m", i, p, y, "A" if i < 5 else None) for i, (p, y) in enumerate(zip(SCORES, OUTCOMES))]
    return spark.createDataFrame(rows, "model_key string, SK_ID_CURR long, p double, y int, region string")


def points(df, *columns):
    """Rows as numbers, from the highest threshold down; the point without one comes first."""
    rows = df.orderBy(F.col("threshold").desc_nulls_first()).select(*columns).collect()
    return [tuple(r) for r in rows]


def approx_rows(rows):
    return [tuple(v if v is None or isinstance(v, str) else pytest.approx(v) for v in row) for row in rows]


def test_curves(ten):
    assert points(M.roc_curve(ten), "threshold", "fpr", "tpr") == approx_rows([
        (None, 0, 0), (1.0, 0, 1 / 4), (0.7, 1 / 6, 2 / 4), (0.5, 1 / 6, 3 / 4), (0.35, 2 / 6, 3 / 4), (0.3, 3 / 6, 3 / 4),
        (0.15, 4 / 6, 1), (0.1, 5 / 6, 1), (0.05, 1, 1)])
    assert points(M.pr_curve(ten), "threshold", "precision", "recall") == approx_rows([
        (None, 1, 0), (1.0, 1, 1 / 4), (0.7, 2 / 3, 2 / 4), (0.5, 3 / 4, 3 / 4), (0.35, 3 / 5, 3 / 4), (0.3, 3 / 6, 3 / 4),
        (0.15, 4 / 8, 1), (0.1, 4 / 9, 1), (0.05, 4 / 10, 1)])
    assert points(M.ks_curve(ten).where("is_peak"), "threshold", "ks") == approx_rows([(0.5, 3 / 4 - 1 / 6)])


def test_calibration_table(ten):
    """The deciles are .05 .095 .14 .15 .24 .325 .41 .56 .7 .73 1, so bins 3 and 8 stay empty."""
    got = {r["bin"]: (r["count"], r["mean_predicted"], r["observed_rate"]) for r in M.calibration_table(ten).collect()}
    want = {"0": (1, 0.05, 0), "1": (1, 0.1, 0), "2": (2, 0.15, 0.5), "4": (1, 0.3, 0), "5": (1, 0.35, 0), "6": (1, 0.5, 1),
            "7": (2, 0.7, 0.5), "9": (1, 1, 1)}
    assert got == {b: pytest.approx(v) for b, v in want.items()}


def test_scorecard_at_the_cheapest_threshold(ten):
    """From 0.11 on no default is approved, at the price of four good applicants."""
    r = M.classification_metrics(ten).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (2, 4, 0, 4)
    want = {"threshold": 0.11, "roc_auc": 19 / 24, "precision_at_threshold": 0.5, "recall_at_threshold": 1, "f1_at_threshold": 2 / 3,
            "approval_rate": 0.2, "bad_rate_approved": 0, "balanced_accuracy": 2 / 3, "top_decile_lift": 2.5, "brier_score": 0.18}
    assert {k: r[k] for k in want} == pytest.approx(want)
    at_half = M.precision_recall_f1(ten, 0.5).first()
    assert [at_half[c] for c in M.PRF_COLUMNS] == pytest.approx([0.75, 0.75, 0.75])


def test_ranks_and_comparison(spark):
    models = spark.createDataFrame([("a", 0.8, 0.3), ("baseline", 0.8, 0.3), ("b", 0.8, 0.4), ("c", None, None)],
                                   "model_key string, roc_auc double, average_precision double")
    assert [r["model_key"] for r in M.rank_models(models).orderBy("rank").collect()] == ["b", "baseline", "a", "c"]
    long = M.metric_comparison(models.where("model_key in ('b', 'c')"))
    assert sorted(map(tuple, long.collect())) == [("b", "average_precision", 0.4), ("b", "roc_auc", 0.8)]


def test_segments_against_the_whole(spark, ten):
    """At 0.5 all of A is approved, and one of the five without a region; six of ten are approved overall."""
    thresholds = spark.createDataFrame([("m", 0.5)], "model_key string, threshold double")
    got = {r["group_value"]: r for r in MO.segment_report(ten, thresholds, ["region"], min_segment_size=5).collect()}
    names = ("segment_count", "segment_default_rate", "disparate_impact_ratio", "fpr_parity_gap", "fnr_parity_gap", "calibration_error",
             "approval_rate", "bad_rate_approved")
    assert {g: tuple(r[n] for n in names) for g, r in got.items()} == {
        "A": pytest.approx((5, 0.2, 1 / 0.6, -1 / 6, 0.75, 0.05, 1, 0.2)),
        "nan": pytest.approx((5, 0.6, 0.2 / 0.6, 1 / 2 - 1 / 6, -0.25, 0.05, 0.2, 0))}


def test_bands_of_a_policy(spark, ten):
    policy = spark.createDataFrame([(0.12, 0.4)], "auto_approve_threshold double, manual_review_threshold double")
    assert sorted(map(tuple, P.policy_bands(ten, policy).collect())) == approx_rows([
        ("AUTO_APPROVE", 0, 0.12, 2, 0, 0.2), ("AUTO_DECLINE", 0.4, 1, 4, 0.75, 0.4), ("MANUAL_REVIEW", 0.12, 0.4, 4, 0.25, 0.4)])


def test_drift_of_a_column_that_became_constant(spark):
    before = spark.createDataFrame([(float(i),) for i in range(101)], "x double")
    after = spark.createDataFrame([(5.0,)] * 7, "x double")
    tenth, last, none = 10 / 101, 11 / 101, 1e-6  # each bin has ten values, the last also the greatest
    want = sum((c - r) * math.log(c / r) for r, c in [(tenth, 1.0), *[(tenth, none)] * 8, (last, none)])
    assert [tuple(r) for r in MO.drift_report(before, after, ["x"]).collect()] == approx_rows([("x", want)])


def test_served_decisions(spark):
    log = spark.createDataFrame(
        [("r1", "a", 1, 0.2), ("r1", "a", 1, 0.2), ("r1", "b", 1, 0.4), ("r2", "a", 2, 0.5), ("r2", "b", 2, float("nan")),
         ("r3", "a", 3, None), ("r4", "a", 9, 0.1)], "request_id string, model_key string, SK_ID_CURR long, pd_score double")
    applications = spark.createDataFrame([(1, 1000.0), (2, 10.0), (3, 5.0)], "SK_ID_CURR long, AMT_CREDIT double")
    losses = DL.expected_loss(log, applications).select("request_id", "model_key", "expected_loss")
    assert sorted(map(tuple, losses.collect())) == approx_rows([("r1", "a", 90), ("r1", "b", 180), ("r2", "a", 2.25)])
    means = DL.ensemble_pd(log).select("request_id", "n_models", "pd_ensemble")
    assert sorted(map(tuple, means.collect())) == approx_rows([("r1", 2, 0.3), ("r2", 1, 0.5), ("r4", 1, 0.1)])


@pytest.mark.parametrize("score, tier, reasons, violations", [
    (0.2, "MANUAL_REVIEW", ["a"], []), (0.2, "AUTO_APPROVE", None, ["missing_field"]), (float("nan"), "AUTO_DECLINE", [], ["pd_not_finite"]),
    (1.5, "AUTO_DECLINE", list("abcdef"), ["pd_out_of_range", "too_many_reasons"]), (0.0, "MAYBE", [], ["unknown_tier"])])
def test_response_contract(spark, score, tier, reasons, violations):
    row = spark.createDataFrame([(score, tier, reasons)], "pd_score double, decision_tier string, reason_codes array<string>")
    assert row.select(DL.violations_expr()).first()[0] == violations


def test_modelling_tables(spark):
    train = spark.createDataFrame([(1, 0, "a"), (2, 0, "a"), (3, 0, "b"), (4, 1, None), (5, None, "b")], "SK_ID_CURR long, TARGET int, kind string")
    test = spark.createDataFrame([("b", 6), (None, 7), ("new", 8)], "kind string, SK_ID_CURR long")
    assert tuple(FE.dataset_profile(train, test).first()) == (5, 3, 3, 2, 0.25, 3, 1)
    assert sorted(map(tuple, FE.balanced_class_weights(train).collect())) == approx_rows([(0, 3, 4 / 6), (1, 1, 2)])
    both = FE.union_train_test(train, test).where("SK_ID_CURR in (4, 6)").orderBy("SK_ID_CURR")
    assert [(r["SK_ID_CURR"], r["TARGET"], r["kind"], r["is_train"]) for r in both.collect()] == [(4, 1, None, True), (6, None, "b", False)]
    known = train.where("SK_ID_CURR < 5")
    modes = PP.fit_modes(known, ["kind"])
    encoded = PP.one_hot_rows(test, ["kind"], modes, PP.fit_categories(known, ["kind"], modes))
    assert sorted((r["SK_ID_CURR"], r["indicator"]) for r in encoded.collect()) == [(6, "cat__kind_b"), (7, "cat__kind_a")]


@pytest.mark.parametrize("recent, summary", [([0, 1], (True, 2, 0.25, 6)), ([0, 0], (False, 0, None, 8))])
def test_recent_rows_need_both_classes(spark, recent, summary):
    flags = spark.createDataFrame([(i % 2, False) for i in range(6)] + [(y, True) for y in recent], "TARGET int, is_oot boolean")
    r = split_summary(flags).first()
    assert (r["oot_enabled"], r["oot_rows"], r["oot_fraction_effective"], r["development_rows"]) == summary


def test_global_attribution_ranks_by_size(spark):
    long = spark.createDataFrame([("b", 1.0), ("b", -3.0), ("a", 2.0), ("c", 0.5), ("c", -0.5)], "feature string, attribution double")
    assert [tuple(r) for r in EX.global_attribution(long, 2).orderBy("rank").collect()] == [("a", 2.0, 1), ("b", 2.0, 2)]


def test_readout_of_a_perfect_model(spark, tmp_path):
    """The baseline costs four good applicants, the perfect champion nothing."""
    rows = [(f"r{i}", i, k, s) for i, (p, y) in enumerate(zip(SCORES, OUTCOMES)) for k, s in (("baseline", p), ("champion", float(y)))]
    spark.createDataFrame(rows, "request_id string, SK_ID_CURR long, model_key string, pd_score double").write.parquet(
        f"{tmp_path}/decision_log.parquet")
    spark.createDataFrame(list(enumerate(OUTCOMES)), "SK_ID_CURR long, TARGET int").write.parquet(f"{tmp_path}/application_train.parquet")
    r = portfolio.business_readout_report(spark, str(tmp_path)).first().asDict()
    assert r.pop("winner_model") == "champion"
    assert r == pytest.approx({
        "baseline_cost": 4, "winner_cost": 0, "cost_saved": 4, "cost_saved_pct": 100, "baseline_capture": 1, "winner_capture": 1,
        "baseline_approvals_per_1k": 200, "winner_approvals_per_1k": 600, "baseline_rejections_per_1k": 800,
        "winner_rejections_per_1k": 400, "winner_fn_per_1k": 0, "winner_fp_per_1k": 0})


def test_explanations_of_the_unlabelled(spark, tmp_path):
    """Credit of three incomes and a low external score give log-odds of 2; applicants 7 and 9 share them."""
    columns = "SK_ID_CURR long, EXT_SOURCE_2 double, AMT_CREDIT double, AMT_INCOME_TOTAL double"
    spark.createDataFrame([(1, 0.9, 1.0, 1.0)], columns).withColumn("TARGET", F.lit(0)).write.parquet(f"{tmp_path}/application_train.parquet")
    spark.createDataFrame([(3, None, 3.0, 1.0), (9, 0.2, 3.0, 1.0), (7, 0.2, 6.0, 2.0), (8, 0.2, 1.0, 1.0)], columns).write.parquet(
        f"{tmp_path}/application_test.parquet")
    top = explanations.riskiest_explanation_job(spark, str(tmp_path)).collect()
    assert [(r["SK_ID_CURR"], r["predicted_default_pd"]) for r in top] == approx_rows([(7, 1 / (1 + math.exp(-2)))])
    assert len(top[0]["reason_codes"]) == 2
    out = tmp_path / "records"
    read = {r["SK_ID_CURR"]: r for r in explanations.export_explanations_json_job(spark, str(tmp_path), str(out)).collect()}
    lines = [json.loads(line) for part in out.glob("part-*") for line in part.read_text().splitlines()]
    odds = {3: -1, 7: 2, 8: 1, 9: 2}
    assert {x["SK_ID_CURR"]: x["predicted_default_pd"] for x in lines} == pytest.approx({i: 1 / (1 + math.exp(-m)) for i, m in odds.items()})
    for x in lines:
        assert x["reason_codes"] == read[x["SK_ID_CURR"]]["reason_codes"] and x["xai_disclaimer"] == explanations.DISCLAIMER
