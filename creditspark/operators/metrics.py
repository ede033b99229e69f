"""Model evaluation over scored rows ``(by..., p, y)``.

All operators take ``by`` (default ``["model_key"]``), so models, data splits,
folds and bootstrap replicates are measured in one plan.  A row is a
*predicted default* when ``p >= threshold`` and *approved* otherwise.  A column
``row_count``, if there is one, says how many equal rows a row stands for.
Rank metrics share :func:`~creditspark.operators.curves.score_table`;
threshold sweeps share :func:`~creditspark.operators.curves.threshold_table`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditspark.functions.arith import rate
from creditspark.functions.grids import COST_GRID, even_grid
from creditspark.operators.curves import (counted, rank_metrics, row_count, running_totals, score_table,
                                          threshold_table)
from creditspark.operators.quantiles import exact_quantiles

BY = ["model_key"]
EPS = 2.0 ** -52
FP_COST = 1.0
FN_COST = 5.0


def _by(by):
    return list(BY if by is None else by)


# ---------------------------------------------------------------- rank metrics

def ranking_summary(scored: DataFrame, by=None) -> DataFrame:
    """``n, positives, negatives, roc_auc, average_precision, ks_statistic, ks_threshold``."""
    by = _by(by)
    st = score_table(scored, by)
    return rank_metrics(st, by).withColumn("n", F.col("positives") + F.col("negatives"))


def roc_auc(scored: DataFrame, by=None) -> DataFrame:
    by = _by(by)
    return ranking_summary(scored, by).select(*by, "n", "positives", "negatives", "roc_auc")


def average_precision(scored: DataFrame, by=None) -> DataFrame:
    by = _by(by)
    return ranking_summary(scored, by).select(*by, "average_precision")


def ks_statistic(scored: DataFrame, by=None) -> DataFrame:
    by = _by(by)
    return ranking_summary(scored, by).select(*by, "ks_statistic", "ks_threshold")


def roc_curve(scored: DataFrame, by=None) -> DataFrame:
    """FPR / TPR at every distinct score, plus the (0, 0) start with NULL threshold."""
    by = _by(by)
    st = score_table(scored, by)
    pts = st.select(*by, F.col("p").alias("threshold"),
                    F.try_divide(F.col("fp").cast("double"), F.col("tot_neg")).alias("fpr"),
                    F.try_divide(F.col("tp").cast("double"), F.col("tot_pos")).alias("tpr"))
    start = st.select(*by).distinct().select(*by, F.lit(None).cast("double").alias("threshold"),
                                             F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def pr_curve(scored: DataFrame, by=None) -> DataFrame:
    """Precision / recall at every distinct score, plus (recall 0, precision 1)."""
    by = _by(by)
    st = score_table(scored, by)
    pts = st.select(*by, F.col("p").alias("threshold"),
                    (F.col("tp") / (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
                    F.try_divide(F.col("tp").cast("double"), F.col("tot_pos")).alias("recall"))
    end = st.select(*by).distinct().select(*by, F.lit(None).cast("double").alias("threshold"),
                                           F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def ks_curve(scored: DataFrame, by=None) -> DataFrame:
    """TPR - FPR at every distinct score, with the peak (highest threshold among ties) marked."""
    by = _by(by)
    st = score_table(scored, by).where((F.col("tot_pos") > 0) & (F.col("tot_neg") > 0))
    pts = st.select(*by, F.col("p").alias("threshold"),
                    (F.col("tp") / F.col("tot_pos").cast("double")).alias("tpr"),
                    (F.col("fp") / F.col("tot_neg").cast("double")).alias("fpr"))
    pts = pts.withColumn("ks", F.col("tpr") - F.col("fpr"))
    peak = pts.groupBy(*by).agg(F.max(F.struct("ks", "threshold")).alias("_pk"))
    return (pts.join(F.broadcast(peak), on=by, how="inner")
            .withColumn("is_peak", F.col("threshold") == F.col("_pk.threshold")).drop("_pk"))


# ------------------------------------------------------------ probability metrics

def _mean(scored: DataFrame, x):
    return F.sum(x * row_count(scored)) / F.sum(row_count(scored))


def brier_score(scored: DataFrame, by=None) -> DataFrame:
    by = _by(by)
    return scored.groupBy(*by).agg(_mean(scored, (F.col("p") - F.col("y")) ** 2).alias("brier_score"))


def log_loss(scored: DataFrame, by=None) -> DataFrame:
    by = _by(by)
    q = F.least(F.greatest(F.col("p"), F.lit(EPS)), F.lit(1.0 - EPS))
    y = F.col("y").cast("double")
    return scored.groupBy(*by).agg(
        _mean(scored, -(y * F.ln(q) + (1.0 - y) * F.ln(1.0 - q))).alias("log_loss"))


def calibration_error(scored: DataFrame, by=None, n_bins: int = 10) -> DataFrame:
    """Expected calibration error over equal-width bins [e_k, e_k+1), the last closed."""
    by = _by(by)
    # Edges k x (1 / n_bins) in doubles, so with ten bins 3 x 0.1 lies just above 0.3.
    edges = [k * (1.0 / n_bins) for k in range(n_bins + 1)]
    inner = F.array(*[F.lit(e) for e in edges[1:-1]])
    p = F.col("p")
    in_range = (p >= edges[0]) & (p <= edges[-1])
    b = F.size(F.filter(inner, lambda e: e <= p))
    times = row_count(scored)
    bins = (scored.groupBy(*by, F.when(in_range, b).alias("_bin"))
            .agg(F.sum(times).alias("cnt"), F.sum(p * times).alias("sp"), F.sum(F.col("y") * times).alias("sy")))
    w = Window.partitionBy(*by)
    contrib = bins.withColumn("_n", F.sum("cnt").over(w)).where(F.col("_bin").isNotNull())
    gap = F.abs(F.col("sp") / F.col("cnt") - F.col("sy") / F.col("cnt"))
    return contrib.groupBy(*by).agg(F.sum(F.col("cnt") / F.col("_n") * gap).alias("ece"))


def calibration_table(scored: DataFrame, by=None, n_bins: int = 10) -> DataFrame:
    """Observed rate against mean PD in quantile bins (l, r], the lowest edge included.

    Equal edges are merged; when every score is equal there is one bin named 'nan'.
    """
    by = _by(by)
    probs = [k / n_bins for k in range(n_bins + 1)]
    scored = counted(scored, by)
    q = exact_quantiles(scored, by, "p", probs)
    edges = q.groupBy(*by).agg(F.array_sort(F.array_distinct(F.collect_list("value"))).alias("_e"))
    p = F.col("p")
    # bin i: e_i < p <= e_(i+1); the first bin also takes p == e_0.
    inner = F.slice(F.col("_e"), 2, F.greatest(F.size("_e") - 2, F.lit(0)))
    idx = F.size(F.filter(inner, lambda e: e < p))
    single = F.size("_e") < 2
    rows = scored.join(F.broadcast(edges), on=by, how="inner").withColumn(
        "bin", F.when(single, F.lit("nan")).otherwise(idx.cast("string")))
    return rows.groupBy(*by, "bin").agg(
        F.sum("row_count").alias("count"), _mean(scored, F.col("p")).alias("mean_predicted"),
        _mean(scored, F.col("y").cast("double")).alias("observed_rate"),
        F.min("p").alias("min_predicted"), F.max("p").alias("max_predicted"))


def top_decile_lift(scored: DataFrame, by=None, fraction: float = 0.1,
                    id_col: str = "SK_ID_CURR", counts: DataFrame | None = None) -> DataFrame:
    """Capture and lift of the k = max(1, ceil(fraction x n)) highest scores.

    Ties at the cut go to the smaller id.  Exact and distributed: running
    counts over distinct scores find the cut score, and a second running
    count orders only the tied rows at that score by id.  ``counts`` is the
    table that ``counted`` makes of the same rows, if the caller has it.
    """
    by = _by(by)
    st = score_table(scored if counts is None else counts, by)
    st = st.withColumn("k", F.greatest(F.lit(1), F.ceil(F.lit(fraction) * (F.col("tot_pos") + F.col("tot_neg")))))
    cum = F.col("tp") + F.col("fp")
    cnt = F.col("pos") + F.col("neg")
    # The cut score: the distinct score whose running count first reaches k.
    cut = (st.where((cum >= F.col("k")) & (cum - cnt < F.col("k")))
           .select(*by, F.col("p").alias("_cut"), "k", "tot_pos", "tot_neg",
                   (F.col("tp") - F.col("pos")).alias("_pos_above"),
                   (cum - cnt).alias("_n_above")))
    tied = (scored.join(F.broadcast(cut), on=by, how="inner")
            .where(F.col("p") == F.col("_cut"))
            .select(*by, id_col, F.col("y").cast("long").alias("_y"), F.lit(1).cast("long").alias("_one")))
    ranked = running_totals(tied, by, [id_col], ["_y", "_one"], descending=False)
    taken = (ranked.join(F.broadcast(cut.select(*by, "k", "_n_above")), on=by)
             .where(F.col("cum__one") <= F.col("k") - F.col("_n_above"))
             .groupBy(*by).agg(F.sum("_y").alias("_pos_tie")))
    res = cut.join(taken, on=by, how="left").withColumn(
        "_top_pos", F.col("_pos_above") + F.coalesce(F.col("_pos_tie"), F.lit(0)))
    n = (F.col("tot_pos") + F.col("tot_neg")).cast("double")
    capture = F.when(F.col("tot_pos") > 0, F.col("_top_pos") / F.col("tot_pos").cast("double")).otherwise(0.0)
    lift = F.when(F.col("tot_pos") > 0, (F.col("_top_pos") / F.col("k").cast("double"))
                  / (F.col("tot_pos") / n)).otherwise(0.0)
    return res.select(*by, F.col("k").cast("long").alias("top_n"),
                      capture.alias("top_decile_capture_rate"), lift.alias("top_decile_lift"))


# -------------------------------------------------------------- threshold metrics

def cost_curve(scored: DataFrame, by=None, grid: list[float] | None = None,
               fp_cost: float = FP_COST, fn_cost: float = FN_COST) -> DataFrame:
    """False positives, false negatives and their cost on a threshold grid."""
    by = _by(by)
    grid = grid or even_grid(*COST_GRID)
    y = F.col("y").cast("long")
    tt = threshold_table(scored, by, grid, sums={"pos": y})
    fp = (F.col("n_total") - F.col("pos_total")) - (F.col("n_below") - F.col("pos_below"))
    fn = F.col("pos_below")
    return tt.select(*by, "threshold", "n_total", fp.alias("false_positives"),
                     fn.alias("false_negatives"),
                     (F.lit(float(fp_cost)) * fp + F.lit(float(fn_cost)) * fn).cast("double")
                     .alias("business_cost"))


def optimal_threshold(scored: DataFrame, by=None, grid=None, fp_cost: float = FP_COST,
                      fn_cost: float = FN_COST) -> DataFrame:
    """The grid threshold with the lowest cost; ties take the lowest threshold."""
    by = _by(by)
    cc = cost_curve(scored, by, grid, fp_cost, fn_cost)
    best = cc.groupBy(*by).agg(F.min(F.struct("business_cost", "threshold", "n_total")).alias("_b"))
    return best.select(*by, F.col("_b.threshold").alias("optimal_threshold"),
                       F.col("_b.business_cost").alias("business_cost"),
                       (F.col("_b.business_cost") / F.col("_b.n_total") * 1000.0)
                       .alias("business_cost_per_1k"))


def confusion_counts(scored: DataFrame, thresholds, by=None) -> DataFrame:
    """``tn, fp, fn, tp`` per group at a threshold: a number, or a DataFrame
    ``(by..., threshold)`` giving each group its own."""
    by = _by(by)
    if isinstance(thresholds, (int, float)):
        rows = scored.withColumn("threshold", F.lit(float(thresholds)))
    else:
        rows = scored.join(F.broadcast(thresholds.select(*by, "threshold")), on=by, how="inner")
    pred = F.col("p") >= F.col("threshold")
    y1 = F.col("y") == 1
    total = lambda cell: F.sum(F.when(cell, row_count(scored)).otherwise(0))
    return rows.groupBy(*by).agg(
        F.first("threshold").alias("threshold"),
        total(~pred & ~y1).alias("tn"), total(pred & ~y1).alias("fp"),
        total(~pred & y1).alias("fn"), total(pred & y1).alias("tp"))


def confusion_rates(counts: DataFrame, by=None) -> DataFrame:
    """Operational rates from confusion counts; any zero denominator gives 0."""
    by = _by(by)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    spec = rate(tn, tn + fp)
    recall = rate(tp, tp + fn)
    approval = rate(tn + fn, n)
    prec = rate(tp, tp + fp)
    return counts.select(
        *by, "threshold", "tn", "fp", "fn", "tp",
        spec.alias("specificity"), rate(fp, fp + tn).alias("false_positive_rate"),
        rate(fn, fn + tp).alias("false_negative_rate"), rate(tn, tn + fn).alias("npv"),
        approval.alias("approval_rate"), (F.lit(1.0) - approval).alias("rejection_rate"),
        rate(fn, fn + tn).alias("bad_rate_approved"), recall.alias("default_capture_rate"),
        ((recall + spec) / 2.0).alias("balanced_accuracy"),
        prec.alias("precision_at_threshold"), recall.alias("recall_at_threshold"),
        rate(2.0 * prec * recall, prec + recall).alias("f1_at_threshold"))


CONFUSION_METRIC_COLUMNS = ["threshold", "tn", "fp", "fn", "tp", "specificity", "false_positive_rate",
                            "false_negative_rate", "npv", "approval_rate", "rejection_rate",
                            "bad_rate_approved", "default_capture_rate", "balanced_accuracy"]
PRF_COLUMNS = ["precision_at_threshold", "recall_at_threshold", "f1_at_threshold"]


def confusion_metrics(scored: DataFrame, threshold=0.5, by=None) -> DataFrame:
    by = _by(by)
    return confusion_rates(confusion_counts(scored, threshold, by), by).select(*by, *CONFUSION_METRIC_COLUMNS)


def precision_recall_f1(scored: DataFrame, threshold=0.5, by=None) -> DataFrame:
    by = _by(by)
    return confusion_rates(confusion_counts(scored, threshold, by), by).select(*by, *PRF_COLUMNS)


def confusion_matrix(scored: DataFrame, thresholds, by=None) -> DataFrame:
    """The four cells per group as rows ``(actual, predicted, count)``, zeros kept."""
    by = _by(by)
    c = confusion_counts(scored, thresholds, by)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(pr).alias("predicted"), F.col(k).alias("count"))
                      for a, pr, k in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return c.select(*by, F.inline(cells))


def classification_metrics(scored: DataFrame, by=None, thresholds: DataFrame | None = None,
                           fp_cost: float = FP_COST, fn_cost: float = FN_COST) -> DataFrame:
    """The full scorecard per group at its threshold (default: its cost-optimal one).

    The rows are read twice: to count them by score, and for the ids of those
    tied at the top decile's edge.
    """
    by = _by(by)
    rows, scored = scored, counted(scored, by)
    if thresholds is None:
        thresholds = optimal_threshold(scored, by, fp_cost=fp_cost, fn_cost=fn_cost) \
            .select(*by, F.col("optimal_threshold").alias("threshold"))
    rank = ranking_summary(scored, by)
    prob = brier_score(scored, by).join(log_loss(scored, by), on=by)
    ece = calibration_error(scored, by)
    top = top_decile_lift(rows, by, counts=scored)
    conf = confusion_rates(confusion_counts(scored, thresholds, by), by)
    out = (conf.join(rank, on=by, how="left").join(prob, on=by, how="left")
           .join(ece, on=by, how="left").join(top, on=by, how="left"))
    return out.select(*by, "threshold", "roc_auc", "average_precision", "brier_score", "log_loss",
                      "ks_statistic", "ece", *PRF_COLUMNS, "top_decile_capture_rate", "top_decile_lift",
                      *CONFUSION_METRIC_COLUMNS[1:])


def metric_comparison(metrics: DataFrame, by=None,
                      names=("roc_auc", "average_precision", "ks_statistic", "ece", "business_cost")) -> DataFrame:
    """Long form ``(by..., metric, value)`` of whichever metrics exist, NULLs left out."""
    by = _by(by)
    present = [m for m in names if m in metrics.columns]
    long = metrics.select(*by, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in present])))
    return long.where(F.col("value").isNotNull())


def rank_models(metrics: DataFrame, baseline_key: str = "baseline") -> DataFrame:
    """Rank 1 = best ROC AUC, then best average precision; a full tie puts the
    baseline first, then ascending key.  NULL metrics sort last.

    ``metrics`` has one row per model (a handful of rows), so one unpartitioned
    window over it is fine.
    """
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("average_precision").desc_nulls_last(),
                       (F.col("model_key") != F.lit(baseline_key)).asc(), F.col("model_key").asc())
    return metrics.withColumn("rank", F.row_number().over(w).cast("int"))
