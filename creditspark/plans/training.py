"""Model development jobs: train, compare, cross-validate, tune and explain.

All of them start from the modelling frame (applications + business features
+ history aggregates) joined to the train / valid / oot split, materialised
once per job because the learners read it several times.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.operators import features as FE
from creditspark.operators import metrics as M
from creditspark.operators import models as MD
from creditspark.operators.splits import stratified_folds, stratified_row_cap
from creditspark.plans import applicants
from creditspark.session import materialize, stored
from creditspark.sources.bundle import write_text


@dataclass
class DevelopmentData:
    rows: DataFrame  # labelled modelling frame with a `split` column

    def part(self, name: str) -> DataFrame:
        return self.rows.where(F.col("split") == name).drop("split")


def development_data(spark: SparkSession, data_dir: str, seed: int = 42, row_cap: int = 0) -> DevelopmentData:
    """The labelled modelling frame with its split, stored once by column: most passes of a fit need few columns."""
    labelled, _ = FE.split_by_origin(applicants.modeling_frame(spark, data_dir))
    splits = applicants.modeling_splits(spark, data_dir, seed=seed, row_cap=row_cap).select("SK_ID_CURR", "split")
    rows = labelled.join(splits, on="SK_ID_CURR", how="inner")
    return DevelopmentData(stored(rows, "development"))


def scored_frame(scores: DataFrame, model_key: str) -> DataFrame:
    """Validation scores in the evaluation layout ``(model_key, SK_ID_CURR, p, y)``."""
    return scores.select(F.lit(model_key).alias("model_key"), "SK_ID_CURR", F.col("pd").alias("p"),
                         F.col("TARGET").cast("int").alias("y"))


def train_and_score(spark, data_dir, model_key: str, params=None, seeds=(42,)) -> DataFrame:
    dev = development_data(spark, data_dir)
    fitted = MD.fit_model(dev.part("train"), model_key, params, seeds)
    return fitted.score(dev.part("valid"), keep=["SK_ID_CURR", "TARGET"]).select(
        "SK_ID_CURR", F.col("TARGET").cast("int").alias("TARGET"), "pd")


def train_baseline_job(spark, data_dir):
    return train_and_score(spark, data_dir, "baseline")


def train_champion_job(spark, data_dir, params=None):
    return train_and_score(spark, data_dir, "champion", params)


def train_forest_job(spark, data_dir, params=None):
    return train_and_score(spark, data_dir, "forest", params)


def train_seed_ensemble_job(spark, data_dir, seeds=(42,), params=None):
    return train_and_score(spark, data_dir, "champion", params, seeds=seeds)


# ------------------------------------------------------------------ comparison

@dataclass
class Comparison:
    metrics: DataFrame
    valid_scores: DataFrame  # (model_key, SK_ID_CURR, p, y)
    oot_scores: DataFrame
    models: dict


def compare(spark, data_dir, champion_params=None, seeds=(42,), model_dir: str | None = None) -> Comparison:
    """Train the baseline and the champion on 'train', score 'valid' and 'oot';
    both fitted models are stored under ``model_dir``."""
    from creditspark.session import scratch_path
    dev = development_data(spark, data_dir)
    train, valid, oot = dev.part("train"), dev.part("valid"), dev.part("oot")
    pre = MD.fit_model_preprocessor(train)
    fitted = {"baseline": MD.fit_model(train, "baseline", preprocessor=pre),
              "champion": MD.fit_model(train, "champion", champion_params, seeds,
                                       preprocessor=pre)}
    store = (model_dir or scratch_path(spark, "compared-models")).rstrip("/")
    for k, m in fitted.items():
        write_text(spark, f"{store}/{k}/preprocessor", m.preprocessor.to_json())
        for i, member in enumerate(m.members):
            member.write().overwrite().save(f"{store}/{k}/member_{i}")
    vs = [scored_frame(m.score(valid), k) for k, m in fitted.items()]
    os_ = [scored_frame(m.score(oot), k) for k, m in fitted.items()]
    valid_scores = materialize(vs[0].unionByName(vs[1]))
    oot_scores = materialize(os_[0].unionByName(os_[1]))
    rs = M.ranking_summary(valid_scores)
    ot = M.optimal_threshold(valid_scores)
    prob = M.brier_score(valid_scores)
    thr = ot.select("model_key", F.col("optimal_threshold").alias("threshold"))
    oot_rank = M.ranking_summary(oot_scores).select("model_key", F.col("roc_auc").alias("oot_roc_auc"))
    oot_cost = M.confusion_counts(oot_scores, thr).select(
        "model_key", (F.col("fp") * M.FP_COST + F.col("fn") * M.FN_COST).cast("double").alias("oot_business_cost"))
    ranked = M.rank_models(rs.select("model_key", "roc_auc", "average_precision", "ks_statistic"))
    metrics = (ranked.join(prob, on="model_key").join(ot, on="model_key")
               .join(oot_rank, on="model_key", how="left").join(oot_cost, on="model_key", how="left")
               .select("model_key", "rank", "roc_auc", "average_precision", "ks_statistic", "brier_score",
                       "optimal_threshold", "business_cost", "oot_roc_auc", "oot_business_cost"))
    return Comparison(metrics, valid_scores, oot_scores, fitted)


def compare_models_job(spark, data_dir, champion_params=None):
    return compare(spark, data_dir, champion_params).metrics


def oot_evaluation_job(spark, data_dir, champion_params=None):
    """Each model on the out-of-time rows at the threshold chosen on validation."""
    c = compare(spark, data_dir, champion_params)
    thr = M.optimal_threshold(c.valid_scores).select("model_key", F.col("optimal_threshold").alias("threshold"))
    rs = M.ranking_summary(c.oot_scores)
    cost = M.confusion_counts(c.oot_scores, thr).select(
        "model_key", "threshold", (F.col("fp") * M.FP_COST + F.col("fn") * M.FN_COST).cast("double")
        .alias("oot_business_cost"))
    return cost.join(rs, on="model_key").select(
        "model_key", "threshold", F.col("n").alias("oot_rows"), F.col("roc_auc").alias("oot_roc_auc"),
        F.col("average_precision").alias("oot_average_precision"),
        F.col("ks_statistic").alias("oot_ks_statistic"), "oot_business_cost")


def native_importance_job(spark, data_dir, params=None, top_n: int = 30, report_top_n: int = 20, output_dir=None):
    """The champion's own feature importances, top n; the top 20 also go to a CSV report."""
    from pyspark.sql import Window

    from creditspark.session import scratch_path
    from creditspark.sources.sinks import write_report_csv
    dev = development_data(spark, data_dir)
    fitted = MD.fit_model(dev.part("train"), "champion", params)
    imp = MD.native_importance(fitted, spark).withColumn("abs_importance", F.abs("importance"))
    # One row per model feature: a bounded table, ranked in one window.
    w = Window.orderBy(F.col("abs_importance").desc(), F.col("feature").asc())
    ranked = materialize(imp.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n))
    write_report_csv(ranked.where(F.col("rank") <= report_top_n).orderBy("rank"),
                     output_dir or scratch_path(spark, "global-importance"))
    return ranked.select("feature", "importance", "abs_importance", "rank")


# ---------------------------------------------------- cross-validation, tuning

def cv_objective(train: DataFrame, params: dict | None = None, requested_folds: int = 5, seed: int = 42) -> DataFrame:
    """0.7 x mean fold average precision + 0.3 x mean fold ROC AUC.

    Each fold refits preprocessing and the champion (seed + fold) on the other
    folds.  The folds are fitted side by side, and the out-of-fold scores of all
    folds are measured in one plan.
    """
    folded = materialize(stratified_folds(train, requested_folds, seed=seed))
    k = folded.agg(F.max("fold")).first()[0] + 1

    def score(fold: int) -> DataFrame:
        fit = MD.fit_model(folded.where(F.col("fold") != fold).drop("fold"), "champion", params, seeds=(seed + fold,))
        return fit.score(folded.where(F.col("fold") == fold), keep=["SK_ID_CURR", "TARGET"]).select(
            F.lit(fold).alias("fold"), "SK_ID_CURR", F.col("pd").alias("p"), F.col("TARGET").cast("int").alias("y"))

    scores = reduce(DataFrame.unionByName, MD.side_by_side(train.sparkSession, score, range(k), k))
    rs = M.ranking_summary(scores, by=["fold"])
    return rs.agg(F.count("*").cast("int").alias("n_folds"),
                  F.avg("average_precision").alias("mean_average_precision"),
                  F.avg("roc_auc").alias("mean_roc_auc")) \
        .withColumn("objective", 0.7 * F.col("mean_average_precision") + 0.3 * F.col("mean_roc_auc"))


def cv_objective_job(spark, data_dir, params=None, folds: int = 5):
    dev = development_data(spark, data_dir)
    return cv_objective(dev.part("train"), params, folds)


def tune_champion(spark: SparkSession, train: DataFrame, n_trials: int = 60, timeout_s: float = 3600.0,
                  folds: int = 5, row_cap: int = 120_000, seed: int = 42,
                  enabled: bool = True, at_once: int = 4) -> DataFrame:
    """Random search over the champion's parameters within a trial and time
    budget, each trial scored by :func:`cv_objective` on a stratified row cap;
    ``at_once`` trials run at the same time.

    Returns ``(trial, params, objective, is_best)``; no rows when disabled.
    """
    schema = "trial int, params map<string,double>, objective double, is_best boolean"
    if not enabled:
        return spark.createDataFrame([], schema)
    sample = materialize(stratified_row_cap(train, row_cap, seed=seed))
    results = MD.search(spark, lambda params: cv_objective(sample, params, folds, seed).first()["objective"],
                        n_trials, timeout_s, seed, at_once)
    best = max((r for r in results if r[2] is not None), key=lambda r: (r[2], -r[0]), default=None)
    rows = [(t, p, o, best is not None and t == best[0]) for t, p, o in results]
    return spark.createDataFrame(rows, schema)


def tune_champion_job(spark, data_dir):
    return tune_champion(spark, development_data(spark, data_dir).part("train"))


# ------------------------------------------------------------------ diagnostics

def diagnostics(valid_scores: DataFrame, oot_scores: DataFrame) -> DataFrame:
    """ROC, PR, KS, calibration, confusion and cost tables for 'valid' and 'oot'
    in one long table ``(split, model_key, diagnostic, point, x, y)``."""
    both = (valid_scores.withColumn("split", F.lit("valid"))
            .unionByName(oot_scores.withColumn("split", F.lit("oot"))))
    by = ["split", "model_key"]
    thr = M.optimal_threshold(valid_scores).select("model_key", F.col("optimal_threshold").alias("threshold"))
    thr_both = thr.crossJoin(F.broadcast(both.select("split").distinct()))

    def pts(df, name, point, x, y):
        return df.select(*by, F.lit(name).alias("diagnostic"), F.col(point).cast("string").alias("point"),
                         F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))

    roc = pts(M.roc_curve(both, by), "roc", "threshold", "fpr", "tpr")
    pr = pts(M.pr_curve(both, by), "pr", "threshold", "recall", "precision")
    ks = pts(M.ks_curve(both, by), "ks", "threshold", "threshold", "ks")
    cal = pts(M.calibration_table(both, by), "calibration", "bin", "mean_predicted", "observed_rate")
    conf = M.confusion_matrix(both, thr_both, by).select(
        *by, F.lit("confusion").alias("diagnostic"),
        F.concat_ws("/", F.col("actual").cast("string"), F.col("predicted").cast("string")).alias("point"),
        F.col("actual").cast("double").alias("x"), F.col("count").cast("double").alias("y"))
    cost = pts(M.cost_curve(both, by), "cost", "threshold", "threshold", "business_cost")
    return roc.unionByName(pr).unionByName(ks).unionByName(cal).unionByName(conf).unionByName(cost)


def diagnostics_by_split_job(spark, data_dir, champion_params=None):
    c = compare(spark, data_dir, champion_params)
    return diagnostics(c.valid_scores, c.oot_scores)
