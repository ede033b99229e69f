"""End-to-end decisioning jobs: train a champion and a policy, save the bundle,
and score applications in batch with a verified bundle."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.functions.reasons import DEFAULT_REASON_MAPPER
from creditspark.operators import features as FE
from creditspark.operators import models as MD
from creditspark.operators import policy as P
from creditspark.operators.decisions import check_responses, decide
from creditspark.operators.explain import linear_terms
from creditspark.plans import applicants, training
from creditspark.session import materialize, scratch_path
from creditspark.sources.bundle import checksums, load_bundle, publish_bundle, published_bundle, save_bundle
from creditspark.sources.sinks import write_report_csv

LOG = logging.getLogger(__name__)
FAST_ROW_CAP = 50_000


@dataclass
class PolicyRun:
    policy: DataFrame
    bundle_path: str | None
    output_dir: str
    valid_scores: DataFrame


def train_to_policy(spark: SparkSession, data_dir: str, output_dir: str | None = None, fast: bool = False,
                    tune: bool = False, champion_params: dict | None = None, seed: int = 42,
                    importance_top_n: int = 20) -> PolicyRun:
    """Features -> split -> (tuning) -> champion -> validation PD -> cheapest
    feasible approve / review policy -> fairness trade-off, importances, bundle.

    All labelled rows take part; ``fast`` is for trial runs and keeps
    ``FAST_ROW_CAP`` of them.  Stops before saving anything when no policy is feasible (empty policy).
    """
    out = (output_dir or scratch_path(spark, "credit-decisioning")).rstrip("/")
    dev = training.development_data(spark, data_dir, seed=seed, row_cap=FAST_ROW_CAP if fast else 0)
    params = dict(champion_params or {})
    if tune and not fast:
        trials = training.tune_champion(spark, dev.part("train"))
        best = trials.where("is_best").select("params").first()
        if best is not None:
            params = {k: float(v) for k, v in best["params"].items()}
    fitted = MD.fit_model(dev.part("train"), "champion", params, seeds=(seed,))
    valid = dev.part("valid")
    scores = materialize(fitted.score(valid, keep=["SK_ID_CURR", "TARGET", *P.FAIRNESS_COLUMNS]))
    scored = scores.select("SK_ID_CURR", F.col("pd").alias("p"), F.col("TARGET").cast("int").alias("y"),
                           *P.FAIRNESS_COLUMNS)
    policy = materialize(P.dual_threshold_policy(scored))
    row = policy.first()
    if row is None:
        LOG.warning("no approve/review threshold pair is feasible; nothing saved")
        return PolicyRun(policy, None, out, scores)
    P.fairness_tradeoff(scored).write.mode("overwrite").parquet(f"{out}/fairness_tradeoff")
    imp = MD.native_importance(fitted, spark).withColumn("abs_importance", F.abs("importance"))
    write_report_csv(imp, f"{out}/global_importance",
                     order_by=[F.col("abs_importance").desc(), F.col("feature").asc()], top_n=importance_top_n)
    explainer = MD.tree_ensemble(fitted.members[0], len(fitted.preprocessor.feature_names), spark)
    thresholds = {"auto_approve_threshold": row["auto_approve_threshold"],
                  "manual_review_threshold": row["manual_review_threshold"]}
    bundle = save_bundle(spark, f"{out}/bundle", fitted, explainer, DEFAULT_REASON_MAPPER, thresholds)
    return PolicyRun(policy, bundle, out, scores)


def train_to_policy_job(spark, data_dir):
    return train_to_policy(spark, data_dir).policy


def publish_baseline(spark: SparkSession, data_dir: str, root: str) -> str:
    """Train the logistic baseline and publish it in ``root`` with its explanation terms and cheapest feasible policy.

    The policy is empty if no pair of thresholds is feasible.
    """
    dev = training.development_data(spark, data_dir)
    train = dev.part("train")
    fitted = MD.fit_model(train, "baseline")
    scores = fitted.score(dev.part("valid"), keep=["TARGET"])
    policy = P.dual_threshold_policy(scores.select(F.col("pd").alias("p"), F.col("TARGET").cast("int").alias("y"))).first()
    names = ("auto_approve_threshold", "manual_review_threshold")
    terms = linear_terms(fitted.members[0], fitted.preprocessor.transform(train, keep=[]))
    return publish_bundle(spark, root, fitted, terms, DEFAULT_REASON_MAPPER, {n: policy[n] for n in names} if policy else {})


def save_model_bundle_job(spark, data_dir):
    """Train the baseline, publish its bundle and list what was stored: each file with its MD5."""
    return checksums(spark, publish_baseline(spark, data_dir, scratch_path(spark, "models")), exclude=())


def load_model_bundle_job(spark, data_dir):
    """Load the bundle that was published last, with its version, parts and checksums verified, and say what it holds."""
    root = scratch_path(spark, "models")
    publish_baseline(spark, data_dir, root)
    b = load_bundle(spark, published_bundle(spark, root))
    return spark.createDataFrame(
        [(b.model.model_key, b.version, len(b.model.members), len(b.model.preprocessor.feature_names), len(b.reason_mapper),
          b.policy.get("auto_approve_threshold"), b.policy.get("manual_review_threshold"))],
        "model_key string, version string, members int, n_features int, reasons int, auto_approve_threshold double, "
        "manual_review_threshold double")


def score_applications(spark: SparkSession, data_dir: str, bundle_path: str,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Unlabelled applications (with their modelling-frame features) scored with
    a verified bundle; responses breaking the contract are quarantined."""
    bundle = load_bundle(spark, bundle_path)
    _, unlabelled = FE.split_by_origin(applicants.modeling_frame(spark, data_dir))
    checked = materialize(check_responses(decide(unlabelled, bundle)))
    bad = checked.where(~F.col("is_valid"))
    if not bad.isEmpty():
        bad.write.mode("append").parquet(quarantine_dir or scratch_path(spark, "quarantine"))
    return checked.where("is_valid").select("SK_ID_CURR", "pd_score", "decision_tier", "reason_codes")


def score_applications_batch_job(spark, data_dir):
    run = train_to_policy(spark, data_dir)
    if run.bundle_path is None:
        return spark.createDataFrame([], "SK_ID_CURR long, pd_score double, decision_tier string, "
                                         "reason_codes array<string>")
    return score_applications(spark, data_dir, run.bundle_path)
