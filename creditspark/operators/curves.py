"""Shared distributed building blocks for ranked metrics and threshold sweeps.

* :func:`running_totals` -- exact running sums in a global order without a
  single-partition window.  Rows are cut into ranges of the leading order
  column (approximate quantile edges, one cheap aggregate), each range is
  summed, the range sums are prefix-summed (a table of at most
  ``groups x n_ranges`` rows), and a window partitioned by ``(group, range)``
  finishes the job.  A hot value cannot overload a range by more than its
  own multiplicity, and callers aggregate by distinct value first.
* :func:`score_table` -- per model (or any ``by`` groups) and distinct score:
  positives, negatives, and cumulative TP / FP for "predict default when
  p >= score".  Every rank metric (AUC, AP, KS, ROC / PR / KS curves) is an
  aggregate over this one table.
* :func:`threshold_table` -- the threshold histogram: one scan buckets each
  row against a fixed grid, then cumulative sums per grid point, so sweeps
  over 40 or 99 thresholds cost one aggregation instead of one pass each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditspark.functions.grids import count_at_or_below, grid_array
from creditspark.session import materialize

DEFAULT_RANGES = 64
SCORE_RANGES = 4096  # equal-width buckets of a probability for score running sums


def row_count(scored: DataFrame) -> Column:
    """How many equal rows each row stands for: its ``row_count``, or 1 in a table without that column."""
    return F.col("row_count") if "row_count" in scored.columns else F.lit(1).cast("long")


def counted(scored: DataFrame, by: list[str]) -> DataFrame:
    """Scored rows of equal ``by``, ``p`` and ``y`` as one row with their ``row_count``.

    All metrics but a tie-break by id can be taken from this table.  It is
    computed once for several readers and has at most two rows per distinct score.
    """
    return materialize(scored.groupBy(*by, "p", "y").agg(F.sum(row_count(scored)).alias("row_count")))


def running_totals(df: DataFrame, by: list[str], order_cols: list[str], values: list[str], *,
                   descending: bool = True, n_ranges: int = DEFAULT_RANGES, range_expr: Column | None = None,
                   prefix: str = "cum_") -> DataFrame:
    """Add ``{prefix}{v}``: the inclusive running sum of each value column within
    ``by`` groups, in the order of ``order_cols`` (descending or ascending).

    ``(by, order_cols)`` must identify rows; aggregate ties first.  Rows are
    cut into ranges of the leading order column: by ``range_expr`` when the
    caller knows an order-preserving bucketing (fine equal-width buckets of a
    probability, the top bits of a uniform hash), otherwise by approximate
    quantile edges from one extra aggregate.
    """
    by = list(by)
    lead = order_cols[0]
    if range_expr is not None:
        ranged = df.withColumn("_rng", range_expr)
    else:
        # Edges per group, so groups on different scales are each split evenly;
        # one small row per group (bounded by the group count), broadcast.
        probs = [i / n_ranges for i in range(1, n_ranges)]
        edges = df.groupBy(*by).agg(F.percentile_approx(F.col(lead).cast("double"), probs, 10000).alias("_edges"))
        x = F.col(lead).cast("double")
        with_edges = df.join(F.broadcast(edges), on=by, how="inner") if by else df.crossJoin(F.broadcast(edges))
        ranged = (with_edges
                  .withColumn("_rng", F.coalesce(F.size(F.filter(F.col("_edges"), lambda e: e < x)), F.lit(0)))
                  .drop("_edges"))
    # Range sums, then the sum of all earlier ranges (at most groups x ranges rows).
    range_sums = ranged.groupBy(*by, "_rng").agg(*[F.sum(v).alias(v) for v in values])
    rng_order = F.col("_rng").desc() if descending else F.col("_rng").asc()
    w_prev = Window.partitionBy(*by).orderBy(rng_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_sums.select(
        *by, "_rng", *[F.coalesce(F.sum(v).over(w_prev), F.lit(0)).alias(f"_off_{v}") for v in values])
    joined = ranged.join(offsets, on=[*by, "_rng"], how="inner")
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    w_in = Window.partitionBy(*by, "_rng").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    keep = [c for c in df.columns]
    return joined.select(*keep, *[(F.sum(v).over(w_in) + F.col(f"_off_{v}")).alias(prefix + v)
                                  for v in values])


def score_table(scored: DataFrame, by: list[str], p: str = "p", y: str = "y",
                n_ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Per ``by`` group and distinct score ``p``: ``pos``, ``neg``, ``tp``, ``fp``
    (positives / negatives with score >= p) and group totals ``P``, ``N``.
    """
    w = row_count(scored)
    yy = F.col(y).cast("long")
    agg = (scored.groupBy(*by, F.col(p).alias("p"))
           .agg(F.sum(w * yy).alias("pos"), F.sum(w * (F.lit(1) - yy)).alias("neg")))
    agg = materialize(agg)  # read by the range sums, the running sums and the totals
    # Scores are probabilities: fine equal-width buckets preserve their order.
    run = running_totals(agg, by, ["p"], ["pos", "neg"], descending=True,
                         range_expr=F.floor(F.col("p") * SCORE_RANGES).cast("long"))
    totals = agg.groupBy(*by).agg(F.sum("pos").alias("tot_pos"), F.sum("neg").alias("tot_neg"))
    return (run.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
            .join(F.broadcast(totals), on=by, how="inner"))


def rank_metrics(st: DataFrame, by: list[str]) -> DataFrame:
    """ROC AUC (ties count half), step average precision and one-sided KS from
    a :func:`score_table`; NULL where a class is absent."""
    P, N = F.col("tot_pos").cast("double"), F.col("tot_neg").cast("double")
    tpr = F.try_divide(F.col("tp"), P)
    fpr = F.try_divide(F.col("fp"), N)
    ks = tpr - fpr
    both = (F.first("tot_pos") > 0) & (F.first("tot_neg") > 0)
    return st.groupBy(*by).agg(
        F.first("tot_pos").alias("positives"), F.first("tot_neg").alias("negatives"),
        F.when(both, F.try_divide(F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)),
                                  F.first(P) * F.first(N))).alias("roc_auc"),
        F.when(F.first("tot_pos") > 0, F.sum(F.when(F.col("pos") > 0, F.try_divide(
            F.try_divide(F.col("pos"), P) * F.col("tp"), F.col("tp") + F.col("fp"))).otherwise(0.0)))
        .alias("average_precision"),
        F.when(both, F.max(F.struct(ks.alias("ks"), F.col("p").alias("t")))).alias("_ks"),
    ).select(*by, "positives", "negatives", "roc_auc", "average_precision",
             F.when(F.col("_ks").isNotNull(), F.greatest(F.col("_ks.ks"), F.lit(0.0))).alias("ks_statistic"),
             F.col("_ks.t").alias("ks_threshold"))


def threshold_table(scored: DataFrame, by: list[str], grid: list[float], p: str = "p",
                    sums: dict[str, Column] | None = None) -> DataFrame:
    """For each group and grid point ``i``: ``n_below`` (rows with p < grid[i])
    and ``{name}_below`` for each extra sum, plus the group totals ``n_total``
    and ``{name}_total`` (which include rows at or above the last point).

    One aggregation per (group, bucket) -- at most ``len(grid) + 1`` rows per
    group -- then cumulative sums computed inside each group's small array.
    """
    sums = dict(sums or {})
    bucket, times = count_at_or_below(grid, F.col(p)), row_count(scored)
    hist = (scored.where(F.col(p).isNotNull())
            .groupBy(*by, bucket.alias("_b"))
            .agg(F.sum(times).alias("n"), *[F.sum(e * times).alias(k) for k, e in sums.items()]))
    packed = hist.groupBy(*by).agg(F.collect_list(F.struct("_b", "n", *sums.keys())).alias("_h"),
                                   F.sum("n").alias("n_total"),
                                   *[F.sum(k).alias(f"{k}_total") for k in sums])
    garr = grid_array(grid)

    def below(field: str, zero):
        return lambda i: F.aggregate(F.filter(F.col("_h"), lambda h: h["_b"] <= i), zero,
                                     lambda acc, h: acc + h[field])

    entries = F.transform(F.sequence(F.lit(0), F.lit(len(grid) - 1)), lambda i: F.struct(
        i.alias("i"), F.element_at(garr, i + 1).alias("threshold"),
        below("n", F.lit(0).cast("long"))(i).alias("n_below"),
        *[below(k, F.lit(0).cast(_sum_type(hist, k)))(i).alias(f"{k}_below") for k in sums]))
    return packed.select(*by, "n_total", *[f"{k}_total" for k in sums],
                         F.inline(entries))


def _sum_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()
