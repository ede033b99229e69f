"""Training to policy, bundles, batch scoring and the decision stream (slowest tests)."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from creditspark.operators import features as FE
from creditspark.operators import metrics as M
from creditspark.operators.decisions import decide
from creditspark.plans import applicants
from creditspark.plans.decisions import score_applications, train_to_policy
from creditspark.sources.bundle import BundleError, load_bundle
from creditspark.sources.tables import read_table
from creditspark.streaming.decisions import ANSWER_SCHEMA, answer_requests, read_answers, stream_decisions


SMALL = {"n_estimators": 12, "learning_rate": 0.2, "num_leaves": 16}  # a champion of a size for tests


@pytest.fixture(scope="module")
def run(spark, sf01):
    r = train_to_policy(spark, sf01, output_dir=tempfile.mkdtemp(prefix="policy-"), champion_params=SMALL)
    assert r.bundle_path is not None
    return r


def test_policy_row_recomputes_from_saved_scores(run):
    from creditspark.operators.policy import dual_threshold_policy
    row = run.policy.first()
    s = run.valid_scores.select(F.col("pd").alias("p"), F.col("TARGET").cast("int").alias("y"))
    again = dual_threshold_policy(s).first()
    assert row == again
    assert row["auto_approve_threshold"] < row["manual_review_threshold"]
    assert os.path.isdir(os.path.join(run.output_dir, "fairness_tradeoff"))
    assert glob.glob(os.path.join(run.output_dir, "global_importance", "*.csv"))


def test_scores_are_probabilities(run):
    lo, hi = run.valid_scores.agg(F.min("pd"), F.max("pd")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_bundle_round_trip_and_refusals(spark, run):
    b = load_bundle(spark, run.bundle_path)
    assert b.model.model_key == "champion" and b.explainer is not None
    assert not any(n.startswith(("num__CODE_GENDER", "cat__CODE_GENDER", "num__DAYS_BIRTH", "num__AGE_YEARS",
                                 "cat__NAME_FAMILY_STATUS", "cat__FLAG_OWN_REALTY"))
                   for n in b.model.preprocessor.feature_names)
    with pytest.raises(BundleError):
        load_bundle(spark, run.bundle_path, expected_version="9.9.9")
    copy = os.path.join(tempfile.mkdtemp(prefix="tamper-"), "bundle")
    shutil.copytree(run.bundle_path, copy)
    target = next(p for p in glob.glob(os.path.join(copy, "policy", "part-*")))
    with open(target, "a", encoding="utf-8") as fh:
        fh.write(" ")
    with pytest.raises(BundleError):
        load_bundle(spark, copy)


def test_batch_scoring_is_stable_and_ignores_protected(spark, sf01, run):
    a = score_applications(spark, sf01, run.bundle_path)
    rows = a.collect()
    assert len(rows) == read_table(spark, sf01, "application_test").count()
    assert all(0.0 <= r["pd_score"] <= 1.0 and 0 < len(r["reason_codes"]) <= 5 for r in rows)
    b = load_bundle(spark, run.bundle_path)
    _, test = FE.split_by_origin(applicants.modeling_frame(spark, sf01))
    flipped = test.withColumn("CODE_GENDER", F.lit("M")).withColumn("DAYS_BIRTH", F.lit(-20000)) \
        .withColumn("FLAG_OWN_REALTY", F.lit("N"))
    x = {r["SK_ID_CURR"]: r["pd_score"] for r in decide(test.repartition(3), b).collect()}
    y = {r["SK_ID_CURR"]: r["pd_score"] for r in decide(flipped, b).collect()}
    assert x == y == {r["SK_ID_CURR"]: r["pd_score"] for r in rows}


def test_stream_equals_batch_and_restart_adds_nothing(spark, sf01, run):
    b = load_bundle(spark, run.bundle_path)
    src = os.path.join(sf01, "decision_requests*.parquet")
    out = tempfile.mkdtemp(prefix="stream-")
    stream_decisions(spark, src, out, b)
    first = sorted(tuple(r) for r in read_answers(spark, out).collect())
    stream_decisions(spark, src, out, b)  # restart on the same checkpoint
    second = sorted(tuple(r) for r in read_answers(spark, out).collect())
    assert first == second
    batch = answer_requests(read_table(spark, sf01, "decision_requests"), b)
    assert sorted(tuple(r) for r in batch.select(*[c.split()[0] for c in ANSWER_SCHEMA.split(", ")]).collect()) == first
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_baseline_learns_planted_signal(spark, sf01):
    from creditspark.plans.training import train_and_score
    s = train_and_score(spark, sf01, "baseline")
    auc = M.roc_auc(s.select(F.lit("b").alias("model_key"), "SK_ID_CURR", F.col("pd").alias("p"),
                             F.col("TARGET").alias("y"))).first()["roc_auc"]
    assert auc > 0.5
