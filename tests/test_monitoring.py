"""Bootstrap intervals, sketch quantiles and PSI laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from creditspark.operators import metrics as M
from creditspark.operators import monitoring as MO
from creditspark.plans import portfolio


@pytest.fixture(scope="module")
def scored_sf01(spark):
    from conftest import data_root
    return portfolio.scored(spark, os.path.join(data_root(), "sf0.1"))


def test_bootstrap_within_allowed_error(scored_sf01):
    full = {r["model_key"]: r for r in M.ranking_summary(scored_sf01).collect()}
    brier = {r["model_key"]: r["brier_score"] for r in M.brier_score(scored_sf01).collect()}
    ll = {r["model_key"]: r["log_loss"] for r in M.log_loss(scored_sf01).collect()}
    rows = MO.bootstrap_intervals(scored_sf01, n_boot=300).collect()
    assert len(rows) == 2 * 5
    for r in rows:
        f = full[r["model_key"]]
        if f["n"] < 1000 or f["positives"] < 50 or f["negatives"] < 50:
            continue
        ref = {"roc_auc": f["roc_auc"], "average_precision": f["average_precision"],
               "ks_statistic": f["ks_statistic"], "brier_score": brier[r["model_key"]],
               "log_loss": ll[r["model_key"]]}[r["metric"]]
        assert abs(r["mean"] - ref) <= 0.02
        assert r["ci_lower"] <= ref <= r["ci_upper"]
        assert r["n_bootstrap_samples"] >= 290


def test_sketch_quantiles_rank_error(scored_sf01):
    q = MO.approx_score_quantiles(scored_sf01).collect()
    by_model = {}
    for r in scored_sf01.select("model_key", "p").collect():
        by_model.setdefault(r[0], []).append(r[1])
    for r in q:
        vals = sorted(by_model[r["model_key"]])
        n = len(vals)
        target = math.ceil(r["quantile"] * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1


def test_psi_of_identical_samples_is_zero(spark):
    df = spark.createDataFrame([(1, float(i % 37)) for i in range(500)], "g int, x double")
    edges = MO.drift_edges(df, ["g"])
    r = MO.psi(df, df, edges, ["g"], ["g"]).first()
    assert r["psi"] == pytest.approx(0.0, abs=1e-12) and r["reference_rows"] == 500


def test_psi_is_positive_under_shift(spark):
    ref = spark.createDataFrame([(1, float(i)) for i in range(1000)], "g int, x double")
    cur = ref.withColumn("x", F.col("x") + 300.0)
    edges = MO.drift_edges(ref, ["g"])
    assert MO.psi(ref, cur, edges, ["g"], ["g"]).first()["psi"] > 0.1


def test_constant_reference_uses_equal_width_bins(spark):
    ref = spark.createDataFrame([(1, 5.0)] * 10, "g int, x double")
    e = MO.drift_edges(ref, ["g"]).first()["edges"]
    assert len(e) == 11 and e[0] == float("-inf") and e[-1] == float("inf")
    assert e[1] == pytest.approx(5.0 + 1e-7)


def test_replicates_do_not_depend_on_partitions(spark):
    counts = spark.createDataFrame([("m", i / 50, i % 2, 1 + i) for i in range(50)],
                                   "model_key string, p double, y int, row_count long")
    draw = lambda df: sorted(map(tuple, MO.replicate_counts(df, 40, 7).collect()))
    found = draw(counts.repartition(1))
    assert found == draw(counts.repartition(7))
    assert sum(r[-1] for r in found) / 40 == pytest.approx(sum(range(1, 51)), rel=0.05)


@pytest.mark.parametrize("metric", [M.ranking_summary, M.brier_score, M.log_loss, M.calibration_error, M.optimal_threshold,
                                    M.confusion_metrics])
def test_counted_rows_give_the_same_metrics(spark, metric):
    rows = spark.createDataFrame([("m", i * i % 17 / 16, int(i % 3 == 0)) for i in range(90)],
                                 "model_key string, p double, y int")
    plain, counted = metric(rows).collect(), metric(M.counted(rows, M.BY)).collect()
    assert len(plain) == len(counted) == 1
    for a, b in zip(plain[0], counted[0]):
        assert a == b if isinstance(a, str) else b == pytest.approx(a)
