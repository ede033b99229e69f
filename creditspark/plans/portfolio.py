"""Jobs over the served-decision log: model quality, policy, fairness, monitoring.

Scored rows are the valid served scores joined to the labelled applications
for the outcome (see :func:`creditspark.operators.decision_log.scored_rows`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.operators import decision_log as dl
from creditspark.operators import metrics as M
from creditspark.operators import policy as P
from creditspark.session import materialize
from creditspark.sources.tables import read_table

CHAMPION = "champion"


def _log(spark, data_dir):
    return read_table(spark, data_dir, "decision_log")


def _apps(spark, data_dir):
    return read_table(spark, data_dir, "application_train")


def scored(spark: SparkSession, data_dir: str, model_keys=None, extra_columns=None) -> DataFrame:
    """Scored rows of the served models."""
    return dl.scored_rows(_log(spark, data_dir), _apps(spark, data_dir), model_keys=model_keys,
                          extra_columns=extra_columns)


def champion_scores(spark, data_dir, extra_columns=None) -> DataFrame:
    return scored(spark, data_dir, [CHAMPION], extra_columns).drop("model_key")


# ------------------------------------------------------------------ evaluation

def roc_auc_report(spark, data_dir):
    return M.roc_auc(scored(spark, data_dir))


def roc_curve_report(spark, data_dir):
    return M.roc_curve(scored(spark, data_dir))


def pr_curve_report(spark, data_dir):
    return M.pr_curve(scored(spark, data_dir))


def average_precision_report(spark, data_dir):
    return M.average_precision(scored(spark, data_dir))


def ks_statistic_report(spark, data_dir):
    return M.ks_statistic(scored(spark, data_dir))


def ks_curve_report(spark, data_dir):
    return M.ks_curve(scored(spark, data_dir))


def brier_score_report(spark, data_dir):
    return M.brier_score(scored(spark, data_dir))


def log_loss_report(spark, data_dir):
    return M.log_loss(scored(spark, data_dir))


def calibration_error_report(spark, data_dir):
    return M.calibration_error(scored(spark, data_dir))


def calibration_table_report(spark, data_dir):
    return M.calibration_table(scored(spark, data_dir))


def top_decile_lift_report(spark, data_dir):
    return M.top_decile_lift(scored(spark, data_dir))


def _optimal_thresholds(s):
    return M.optimal_threshold(s).select("model_key", F.col("optimal_threshold").alias("threshold"))


def confusion_matrix_report(spark, data_dir):
    s = M.counted(scored(spark, data_dir), M.BY)
    return M.confusion_matrix(s, _optimal_thresholds(s))


def confusion_metrics_report(spark, data_dir, threshold: float = 0.5):
    return M.confusion_metrics(scored(spark, data_dir), threshold)


def precision_recall_f1_report(spark, data_dir, threshold: float = 0.5):
    return M.precision_recall_f1(scored(spark, data_dir), threshold)


def classification_metrics_report(spark, data_dir):
    return M.classification_metrics(scored(spark, data_dir))


def threshold_cost_curve_report(spark, data_dir):
    return M.cost_curve(scored(spark, data_dir)).drop("n_total")


def optimal_threshold_report(spark, data_dir):
    return M.optimal_threshold(scored(spark, data_dir))


def _headline(s):
    cost = F.col("fp") * M.FP_COST + F.col("fn") * M.FN_COST
    return M.classification_metrics(s).withColumn("business_cost", cost)


def metric_comparison_report(spark, data_dir):
    return M.metric_comparison(_headline(scored(spark, data_dir)))


def rank_models_report(spark, data_dir):
    rs = M.ranking_summary(scored(spark, data_dir))
    return M.rank_models(rs.select("model_key", "roc_auc", "average_precision"))


def business_readout_report(spark, data_dir, baseline_key: str = "baseline"):
    """Winner (rank 1) against the baseline at each model's cost-optimal threshold."""
    s = M.counted(scored(spark, data_dir), M.BY)
    rs = M.rank_models(M.ranking_summary(s).select("model_key", "roc_auc", "average_precision"))
    ot = M.optimal_threshold(s)
    conf = M.confusion_rates(M.confusion_counts(
        s, ot.select("model_key", F.col("optimal_threshold").alias("threshold"))))
    per = (ot.join(conf, on="model_key").join(rs.select("model_key", "rank"), on="model_key")
           .select("model_key", "rank", "business_cost", "default_capture_rate", "approval_rate",
                   "rejection_rate", (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n"),
                   "fn", "fp"))
    w = per.where(F.col("rank") == 1).select(*[F.col(c).alias("w_" + c) for c in per.columns])
    b = per.where(F.col("model_key") == baseline_key).select(*[F.col(c).alias("b_" + c) for c in per.columns])
    saved = F.col("b_business_cost") - F.col("w_business_cost")
    return w.crossJoin(b).select(
        F.col("w_model_key").alias("winner_model"), F.col("b_business_cost").alias("baseline_cost"),
        F.col("w_business_cost").alias("winner_cost"), saved.alias("cost_saved"),
        F.when(F.col("b_business_cost") != 0, 100.0 * saved / F.col("b_business_cost")).otherwise(0.0)
        .alias("cost_saved_pct"),
        F.col("b_default_capture_rate").alias("baseline_capture"),
        F.col("w_default_capture_rate").alias("winner_capture"),
        (1000.0 * F.col("b_approval_rate")).alias("baseline_approvals_per_1k"),
        (1000.0 * F.col("w_approval_rate")).alias("winner_approvals_per_1k"),
        (1000.0 * F.col("b_rejection_rate")).alias("baseline_rejections_per_1k"),
        (1000.0 * F.col("w_rejection_rate")).alias("winner_rejections_per_1k"),
        (1000.0 * F.col("w_fn") / F.col("w_n")).alias("winner_fn_per_1k"),
        (1000.0 * F.col("w_fp") / F.col("w_n")).alias("winner_fp_per_1k"))


# ---------------------------------------------------------------------- policy

def policy_frontier_report(spark, data_dir):
    return P.policy_frontier(champion_scores(spark, data_dir))


def dual_threshold_policy_report(spark, data_dir):
    return P.dual_threshold_policy(champion_scores(spark, data_dir))


def fair_dual_threshold_policy_report(spark, data_dir):
    s = champion_scores(spark, data_dir, P.FAIRNESS_COLUMNS)
    return P.fair_dual_threshold_policy(s)


def fairness_tradeoff_report(spark, data_dir):
    s = champion_scores(spark, data_dir, P.FAIRNESS_COLUMNS)
    return P.fairness_tradeoff(s)


def lgd_sensitivity_report(spark, data_dir):
    return P.lgd_sensitivity(champion_scores(spark, data_dir))


def policy_bands_report(spark, data_dir):
    s = champion_scores(spark, data_dir)
    return P.policy_bands(s, P.dual_threshold_policy(s))


# ------------------------------------------------------------ served decisions

def expected_loss_report(spark, data_dir):
    return dl.expected_loss(_log(spark, data_dir), _apps(spark, data_dir))


def decision_tier_report(spark, data_dir):
    return dl.rederive_tiers(_log(spark, data_dir))


def ensemble_pd_report(spark, data_dir):
    return dl.ensemble_pd(_log(spark, data_dir))


def reason_code_frequency_report(spark, data_dir):
    return dl.reason_code_frequency(_log(spark, data_dir))


def validate_decision_log_report(spark, data_dir, output_dir: str | None = None):
    """Check every served decision against the response contract; valid rows go
    to ``{output_dir}/checked=accepted`` and the rest, with their violations, to
    ``{output_dir}/checked=quarantine``."""
    from creditspark.session import scratch_path
    out = (output_dir or scratch_path(spark, "decision-log-validation")).rstrip("/")
    log = _log(spark, data_dir)
    checked = log.withColumn("violations", dl.violations_expr()).withColumn("is_valid", F.size("violations") == 0)
    # One write, parted by validity; readers of either side scan that side alone.
    (checked.withColumn("checked", F.when(F.col("is_valid"), "accepted").otherwise("quarantine"))
     .write.mode("overwrite").partitionBy("checked").parquet(out))
    return spark.read.schema(checked.schema).parquet(out).select("request_id", "model_key", "pd_score", "decision_tier", "violations", "is_valid")


# ------------------------------------------------------------------ monitoring

def population_stability_report(spark, data_dir, cut: str = "2025-07-01T00:00:00Z"):
    """Champion score PSI: decisions before ``cut`` (with its time zone) against the rest."""
    from creditspark.operators import monitoring as MO
    d = dl.valid_scores(_log(spark, data_dir).where(F.col("model_key") == CHAMPION), ["decided_at"])
    side = F.when(F.col("decided_at") < F.to_timestamp(F.lit(cut)), "ref").otherwise("cur")
    x = materialize(d.groupBy(F.lit(1).alias("_g"), side.alias("side"), F.col("pd_score").alias("x"))
                    .agg(F.count("*").alias("row_count")))
    ref, cur = x.where("side = 'ref'"), x.where("side = 'cur'")
    edges = MO.drift_edges(ref, ["_g"])
    out = MO.psi(ref, cur, edges, ["_g"], ["_g"])
    return out.select("reference_rows", "current_rows", "psi")


def recalibrated_scores(spark, data_dir):
    """The default rate that each model's scores really stand for."""
    from creditspark.operators.calibration import recalibrate
    return recalibrate(scored(spark, data_dir))


def utc_month(timestamp: str):
    """The UTC calendar month as ``yyyy-MM``, whatever the session's time zone."""
    days = F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM")


def monthly_score_drift_report(spark, data_dir):
    """Per model and UTC month: volume, mean PD and PSI against the model's first month."""
    from creditspark.operators import monitoring as MO
    d = materialize(dl.valid_scores(_log(spark, data_dir), ["decided_at"])
                    .groupBy("model_key", utc_month("decided_at").alias("month"), F.col("pd_score").alias("x"))
                    .agg(F.count("*").alias("row_count")))
    first = d.groupBy("model_key").agg(F.min("month").alias("month"))
    ref = d.join(F.broadcast(first), on=["model_key", "month"]).select("model_key", "x", "row_count")
    edges = MO.drift_edges(ref, ["model_key"])
    drift = MO.psi(ref, d, edges, ["model_key", "month"], ["model_key"])
    level = d.groupBy("model_key", "month").agg(
        F.sum("row_count").alias("n"), (F.sum(F.col("x") * F.col("row_count")) / F.sum("row_count")).alias("mean_pd"))
    return level.join(drift.select("model_key", "month", "psi"), on=["model_key", "month"], how="left") \
        .select("model_key", "month", "n", "mean_pd", "psi")


def monthly_policy_backtest(spark, data_dir):
    """Month by month: the policy chosen on the champion's earlier decisions, and whether it kept its limits."""
    rows = dl.scored_rows(_log(spark, data_dir), _apps(spark, data_dir), model_keys=[CHAMPION], log_columns=["decided_at"])
    return P.policy_backtest(rows.withColumn("month", utc_month("decided_at")), "month")


def segment_report_job(spark, data_dir, min_segment_size: int = 1000):
    from creditspark.operators import monitoring as MO
    s = scored(spark, data_dir, extra_columns=MO.SEGMENT_COLUMNS)
    return MO.segment_report(s, _optimal_thresholds(s), min_segment_size=min_segment_size)


def bootstrap_intervals_report(spark, data_dir, n_boot: int = 300, seed: int = 42):
    from creditspark.operators import monitoring as MO
    return MO.bootstrap_intervals(scored(spark, data_dir), n_boot=n_boot, seed=seed)


def approx_score_quantiles_report(spark, data_dir):
    from creditspark.operators import monitoring as MO
    return MO.approx_score_quantiles(scored(spark, data_dir))
