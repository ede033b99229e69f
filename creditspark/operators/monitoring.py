"""Monitoring: drift (PSI), segment fairness, bootstrap intervals and score quantiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.operators.policy import FAIRNESS_COLUMNS
from creditspark.functions.arith import rate
from creditspark.operators.curves import counted, rank_metrics, row_count, score_table
from creditspark.operators.metrics import brier_score, log_loss
from creditspark.operators.quantiles import exact_quantiles

PSI_EPS = 1e-6
N_BINS = 10
DRIFT_COLUMNS = ["CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
                 "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "CNT_FAM_MEMBERS",
                 "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
SEGMENT_COLUMNS = FAIRNESS_COLUMNS
MIN_SEGMENT_SIZE = 1000


def to_long(df: DataFrame, columns: list[str], keep: list[str] | None = None,
            name: str = "feature", value: str = "x") -> DataFrame:
    """Unpivot numeric columns to ``(keep..., feature, x)`` as doubles, NULLs dropped."""
    keep = list(keep or [])
    cols = [c for c in columns if c in df.columns]
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*keep, F.inline(arr)).where(F.col(value).isNotNull())


def drift_edges(ref: DataFrame, by: list[str], value: str = "x", n_bins: int = N_BINS) -> DataFrame:
    """Bin edges per group from the reference sample.

    Distinct linearly interpolated quantiles at k / n_bins; with fewer than 3
    of them, ``n_bins + 1`` equal-width edges from min to max (max = min + 1e-6
    when constant).  The outer edges are then -inf and +inf.
    """
    probs = [k / n_bins for k in range(n_bins + 1)]
    q = exact_quantiles(ref, by, value, probs)
    qe = q.groupBy(*by).agg(F.array_sort(F.array_distinct(F.collect_list("value"))).alias("_q"))
    mm = ref.where(F.col(value).isNotNull()).groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    hi = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo") + 1e-6).otherwise(F.col("_hi"))
    step = (hi - F.col("_lo")) / float(n_bins)
    width = F.transform(F.sequence(F.lit(0), F.lit(n_bins)),
                        lambda k: F.when(k == n_bins, hi).otherwise(F.col("_lo") + k.cast("double") * step))
    raw = F.when(F.size("_q") >= 3, F.col("_q")).otherwise(width)
    inf = float("inf")
    edges = F.concat(F.array(F.lit(-inf)), F.slice(raw, 2, F.size(raw) - 2), F.array(F.lit(inf)))
    return qe.join(mm, on=by, how="inner").select(*by, edges.alias("edges"))


def _bin_index(value: str = "x"):
    """Bin j holds edges[j] <= x < edges[j+1]."""
    x = F.col(value)
    inner = F.slice(F.col("edges"), 2, F.size("edges") - 2)
    return F.size(F.filter(inner, lambda e: e <= x))


def psi(ref: DataFrame, cur: DataFrame, edges: DataFrame, by: list[str], edge_by: list[str],
        value: str = "x", eps: float = PSI_EPS) -> DataFrame:
    """Population stability index of ``cur`` against ``ref`` per ``by`` group.

    ``ref`` and ``edges`` are keyed by ``edge_by`` (a subset of ``by``); shares
    are bin counts over each side's non-null total (over max(total, 1)),
    floored at ``eps`` and not renormalised.  Rows count as often as their ``row_count`` says.  When ``by == edge_by`` every
    group with reference values gets a row, even with no current values.
    """
    e = F.broadcast(edges)
    rc = (ref.where(F.col(value).isNotNull()).join(e, on=edge_by).withColumn("bin", _bin_index(value))
          .groupBy(*edge_by, "bin").agg(F.sum(row_count(ref)).alias("rn")))
    cc = (cur.where(F.col(value).isNotNull()).join(e, on=edge_by).withColumn("bin", _bin_index(value))
          .groupBy(*by, "bin").agg(F.sum(row_count(cur)).alias("cn")))
    if list(by) == list(edge_by):
        rexp = rc
    else:
        rexp = cc.select(*by).distinct().join(rc, on=edge_by, how="inner")
    both = rexp.join(cc, on=[*by, "bin"], how="full_outer").na.fill(0, ["rn", "cn"])
    w = Window.partitionBy(*by)
    sh = (both.withColumn("reference_rows", F.sum("rn").over(w))
          .withColumn("current_rows", F.sum("cn").over(w)))
    r = F.greatest(F.col("rn") / F.greatest(F.col("reference_rows"), F.lit(1)), F.lit(eps))
    c = F.greatest(F.col("cn") / F.greatest(F.col("current_rows"), F.lit(1)), F.lit(eps))
    return sh.groupBy(*by).agg(F.first("reference_rows").alias("reference_rows"),
                               F.first("current_rows").alias("current_rows"),
                               F.sum((c - r) * F.ln(c / r)).alias("psi"))


def drift_report(ref: DataFrame, cur: DataFrame, columns: list[str] = DRIFT_COLUMNS) -> DataFrame:
    """PSI of every numeric column between a reference and a current table;
    one row per column with reference values."""
    rl = to_long(ref, columns)
    cl = to_long(cur, [c for c in columns if c in ref.columns])
    edges = drift_edges(rl, ["feature"])
    return psi(rl, cl, edges, ["feature"], ["feature"]).select("feature", "psi")


# ----------------------------------------------------------------- segments

def segment_report(scored: DataFrame, thresholds: DataFrame, group_columns=None,
                   min_segment_size: int = MIN_SEGMENT_SIZE, by=None) -> DataFrame:
    """Fairness and error rates per model x group column x value against the model overall.

    NULL group values form the group 'nan'; segments under ``min_segment_size``
    rows are left out.  Rows are unpivoted once and aggregated per segment, so
    no segment is ever materialised on one task.
    """
    by = list(by or ["model_key"])
    group_columns = [c for c in (group_columns or SEGMENT_COLUMNS) if c in scored.columns]
    rows = scored.join(F.broadcast(thresholds.select(*by, "threshold")), on=by)
    pred = F.col("p") >= F.col("threshold")
    y1 = F.col("y") == 1

    def counts(df, keys):
        return df.groupBy(*keys).agg(
            F.count("*").alias("n"), F.sum("y").alias("sy"), F.sum("p").alias("sp"),
            F.count_if(~pred & ~y1).alias("tn"), F.count_if(pred & ~y1).alias("fp"),
            F.count_if(~pred & y1).alias("fn"), F.count_if(pred & y1).alias("tp"))

    arr = F.array(*[F.struct(F.lit(c).alias("group_column"),
                             F.coalesce(F.col(c).cast("string"), F.lit("nan")).alias("group_value"))
                    for c in group_columns])
    long = rows.select(*by, "p", "y", "threshold", F.inline(arr))
    seg = counts(long, [*by, "group_column", "group_value"]).where(F.col("n") >= min_segment_size)
    ov = counts(rows, by).select(*by, rate(F.col("tn") + F.col("fn"), F.col("n")).alias("o_approval"),
                                 rate("fp", F.col("fp") + F.col("tn")).alias("o_fpr"),
                                 rate("fn", F.col("fn") + F.col("tp")).alias("o_fnr"))
    approval = rate(F.col("tn") + F.col("fn"), F.col("n"))
    fpr = rate("fp", F.col("fp") + F.col("tn"))
    fnr = rate("fn", F.col("fn") + F.col("tp"))
    return seg.join(F.broadcast(ov), on=by).select(
        *by, "group_column", "group_value", F.col("n").alias("segment_count"),
        (F.col("sy") / F.col("n")).alias("segment_default_rate"),
        (approval / F.greatest(F.col("o_approval"), F.lit(1e-6))).alias("disparate_impact_ratio"),
        (fpr - F.col("o_fpr")).alias("fpr_parity_gap"), (fnr - F.col("o_fnr")).alias("fnr_parity_gap"),
        F.abs(F.col("sp") / F.col("n") - F.col("sy") / F.col("n")).alias("calibration_error"),
        approval.alias("approval_rate"), rate("fn", F.col("fn") + F.col("tn")).alias("bad_rate_approved"),
        fpr.alias("false_positive_rate"), fnr.alias("false_negative_rate"))


# ---------------------------------------------------------------- bootstrap

def replicate_counts(counts: DataFrame, n_boot: int, seed: int) -> DataFrame:
    """``counts`` once for each replicate ``rep``, with ``row_count`` drawn anew; rows that were not drawn are left out.

    ``n`` rows drawn with Poisson(1) weights come up Poisson(``n``) times in all.
    Each row's draws are seeded by its values, so partitioning does not change them.
    """
    keyed = counts.withColumn("_key", F.xxhash64(*[c for c in counts.columns if c != "row_count"]))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, keys = batch.column("row_count").to_numpy(), batch.column("_key").to_numpy().view(np.uint64)
            drawn = [np.random.default_rng([seed, int(key)]).poisson(times, n_boot) for key, times in zip(keys, n)]
            offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * n_boot)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(np.array(drawn, np.int64).ravel()))],
                [*batch.schema.names, "_drawn"])

    drawn = keyed.mapInArrow(draw, T.StructType([*keyed.schema, T.StructField("_drawn", T.ArrayType(T.LongType()))]))
    return (drawn.drop("row_count", "_key").select("*", F.posexplode("_drawn").alias("rep", "row_count")).drop("_drawn")
            .where("row_count > 0"))


BOOTSTRAP_METRICS = ["roc_auc", "average_precision", "ks_statistic", "brier_score", "log_loss"]


def bootstrap_intervals(scored: DataFrame, n_boot: int = 300, seed: int = 42, by=None,
                        alpha: float = 0.05) -> DataFrame:
    """Percentile intervals of rank and probability metrics over resamples.

    Replicates weigh rows by independent Poisson(1) counts, the online form of
    sampling n rows with replacement.  Rows of equal score and outcome are
    counted first and drawn together, so the work grows with the number of
    distinct scores, not of rows.  Replicates lacking a class are skipped.
    """
    by = list(by or ["model_key"])
    keys = [*by, "rep"]
    counts = counted(scored, by)
    rep = replicate_counts(counts, n_boot, seed)
    rk = rank_metrics(score_table(rep, keys), keys).where(F.col("positives") > 0).where(F.col("negatives") > 0)
    per = rk.join(brier_score(rep, keys), on=keys).join(log_loss(rep, keys), on=keys)
    long = per.select(*keys, F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v"))
                                               for m in BOOTSTRAP_METRICS])))
    stats = long.groupBy(*by, "metric").agg(
        F.avg("v").alias("mean"),
        F.percentile("v", F.array(F.lit(alpha / 2), F.lit(1 - alpha / 2))).alias("_ci"),
        F.count("v").cast("int").alias("n_bootstrap_samples"))
    models = counts.select(*by).distinct()
    grid = models.crossJoin(F.broadcast(
        scored.sparkSession.createDataFrame([(m,) for m in BOOTSTRAP_METRICS], "metric string")))
    return (grid.join(stats, on=[*by, "metric"], how="left")
            .select(*by, "metric", "mean", F.col("_ci")[0].alias("ci_lower"), F.col("_ci")[1].alias("ci_upper"),
                    F.coalesce("n_bootstrap_samples", F.lit(0)).alias("n_bootstrap_samples")))


def approx_score_quantiles(scored: DataFrame, by=None, probs=None, accuracy: int = 10000) -> DataFrame:
    """Deciles from a mergeable sketch (``percentile_approx``): one pass, bounded memory."""
    by = list(by or ["model_key"])
    probs = probs or [i / 10 for i in range(1, 10)]
    agg = scored.groupBy(*by).agg(F.percentile_approx("p", probs, accuracy).alias("_v"))
    qs = F.array(*[F.lit(float(q)) for q in probs])
    return agg.select(*by, F.inline(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias("value"))))
