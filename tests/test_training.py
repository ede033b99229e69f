"""Training jobs on small made-up applicants whose default depends on one column."""

import random
import time

import pytest
from pyspark.sql import functions as F

from creditspark.operators import metrics as M
from creditspark.operators import models as MD
from creditspark.plans import training

SMALL = {"n_estimators": 3, "learning_rate": 0.3, "num_leaves": 4, "min_child_samples": 1}


@pytest.fixture(scope="module")
def applicants(spark):
    rng = random.Random(2)
    rows = [(i, int(rng.random() < (0.7 if i % 4 == 0 else 0.1)), float(i % 4), rng.random(), rng.choice(["x", "y", None])) for i in range(400)]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, signal double, noise double, kind string")


def auc(scores):
    return M.roc_auc(training.scored_frame(scores, "m")).first()["roc_auc"]


@pytest.mark.parametrize("key, params", [("champion", SMALL), ("forest", {"n_estimators": 5, "max_depth": 3}), ("baseline", None)])
def test_each_model_learns_the_signal(spark, applicants, key, params):
    fitted = MD.fit_model(applicants, key, params)
    assert auc(fitted.score(applicants)) > 0.7
    importance = {r["feature"]: abs(r["importance"]) for r in MD.native_importance(fitted, spark).collect()}
    assert importance["num__signal"] > 0
    if key != "champion":  # whose importance is how often it splits by a feature, and noise takes many small splits
        assert max(importance, key=importance.get) == "num__signal"


def test_an_ensemble_averages_its_seeds(applicants):
    params = {**SMALL, "subsample": 0.5}
    by_seed = [{r["SK_ID_CURR"]: r["pd"] for r in MD.fit_model(applicants, "champion", params, seeds).score(applicants).collect()}
               for seeds in ((1,), (2,), (1, 2))]
    assert by_seed[0] != by_seed[1]
    assert by_seed[2] == pytest.approx({i: (by_seed[0][i] + by_seed[1][i]) / 2 for i in by_seed[0]})


def test_objective_equals_folds_fitted_one_after_another(applicants):
    got = training.cv_objective(applicants, SMALL, requested_folds=3, seed=5).first()
    folded = training.stratified_folds(applicants, 3, seed=5)
    parts = []
    for fold in range(3):
        fitted = MD.fit_model(folded.where(F.col("fold") != fold).drop("fold"), "champion", SMALL, seeds=(5 + fold,))
        scores = training.scored_frame(fitted.score(folded.where(F.col("fold") == fold)), "m")
        parts.append(M.ranking_summary(scores).first())
    precision, area = (sum(p[c] for p in parts) / 3 for c in ("average_precision", "roc_auc"))
    assert tuple(got) == (3, pytest.approx(precision), pytest.approx(area), pytest.approx(0.7 * precision + 0.3 * area))


def test_search_keeps_its_draws_and_its_budget(spark):
    one, many = (MD.search(spark, lambda params: params["num_leaves"], 6, 60, seed=3, at_once=n) for n in (1, 6))
    assert one == many and [t for t, *_ in one] == list(range(6))
    assert all(set(params) <= set(MD.CHAMPION_DEFAULTS) for _, params, _ in one)
    late = MD.search(spark, lambda params: time.sleep(0.2), 20, 0.3, at_once=2)
    assert 2 <= len(late) <= 4


def test_tuning_marks_the_earliest_best_trial(spark, applicants, monkeypatch):
    objectives = iter([0.2, 0.5, 0.5])
    monkeypatch.setattr(training, "cv_objective", lambda *_: spark.range(1).select(F.lit(next(objectives)).alias("objective")))
    trials = training.tune_champion(spark, applicants, n_trials=3, at_once=1).orderBy("trial").collect()
    assert [(r["trial"], r["objective"], r["is_best"]) for r in trials] == [(0, 0.2, False), (1, 0.5, True), (2, 0.5, False)]
    assert training.tune_champion(spark, applicants, enabled=False).count() == 0


def test_diagnostics_of_both_splits(spark):
    rows = spark.createDataFrame([("m", i, i / 10, int(i > 5)) for i in range(10)], "model_key string, SK_ID_CURR long, p double, y int")
    got = training.diagnostics(rows, rows.where("SK_ID_CURR > 3")).where("diagnostic = 'confusion'")
    cells = {(r["split"], r["point"]): r["y"] for r in got.collect()}
    assert sum(v for (split, _), v in cells.items() if split == "valid") == 10
    assert sum(v for (split, _), v in cells.items() if split == "oot") == 6
    assert cells["valid", "1/0"] == cells["oot", "1/0"] == 0


def test_passes_over_development_data_read_only_their_columns(spark, sf001, capsys):
    training.development_data(spark, sf001).rows.select("TARGET").explain()
    assert "ReadSchema: struct<TARGET:int>" in capsys.readouterr().out
