"""Samples and data splits with exact sizes that do not depend on partitioning.

Rows are ordered within a class by ``(seeded hash of the id, id)`` and cut by
exact running counts (:func:`~creditspark.operators.curves.running_totals`),
so a split is repeatable for a seed, has exactly the requested size, and needs
no window over a whole class in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditspark.operators.policy import FAIRNESS_COLUMNS
from creditspark.functions.hashing import seeded_hash
from creditspark.operators.curves import running_totals
from creditspark.operators.quantiles import exact_quantiles

KEY = "SK_ID_CURR"
LABEL = "TARGET"
TIME_COLUMN = "DAYS_ID_PUBLISH"
OOT_FRACTION = 0.15
MIN_VALID_TIMES = 1000
VALID_FRACTION = 0.2
SEED = 42


def _ranked(df: DataFrame, by: list[str], seed: int, key: str) -> DataFrame:
    """Add ``_rank`` (1-based) within ``by`` groups by (seeded hash, key)."""
    h = df.withColumn("_h", seeded_hash(seed, key)).withColumn("_one", F.lit(1).cast("long"))
    # The hash is uniform, so its top bits are evenly filled, order-preserving ranges.
    r = running_totals(h, by, ["_h", key], ["_one"], descending=False,
                       range_expr=F.shiftright(F.col("_h"), 52))
    return r.withColumnRenamed("cum__one", "_rank").drop("_h", "_one")


def class_quotas(df: DataFrame, target, label: str = LABEL) -> DataFrame:
    """Per class: ``floor(target x count / n)`` plus one for the classes with the
    largest remainders until the quotas sum to ``target``.

    ``target`` is an int or a Column over ``n`` (the row count).  Integer
    arithmetic throughout, so remainders compare exactly.
    """
    counts = df.groupBy(label).agg(F.count("*").alias("_cnt"))
    w_all = Window.partitionBy()
    # A handful of classes: the unpartitioned windows see a few rows only.
    c = counts.withColumn("_n", F.sum("_cnt").over(w_all))
    tgt = target if not isinstance(target, int) else F.lit(target).cast("long")
    c = (c.withColumn("_target", tgt.cast("long"))
         .withColumn("_product", F.expr("cast(_target as decimal(19,0)) * cast(_cnt as decimal(19,0))"))
         .withColumn("_base", F.expr("_product div _n"))
         .withColumn("_rem", F.expr("cast(_product % _n as bigint)")))
    c = c.withColumn("_left", F.col("_target") - F.sum("_base").over(w_all))
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label).asc())
    return c.withColumn("quota", F.col("_base") + F.when(F.row_number().over(order) <= F.col("_left"), 1)
                        .otherwise(0)).select(label, "_cnt", "_n", "quota")


def stratified_sample_flag(df: DataFrame, target, label: str = LABEL, seed: int = SEED,
                           key: str = KEY, flag: str = "in_sample") -> DataFrame:
    """Flag exactly ``target`` rows, shared between classes by :func:`class_quotas`."""
    q = class_quotas(df, target, label)
    r = _ranked(df, [label], seed, key)
    return (r.join(F.broadcast(q.select(label, "quota")), on=label, how="left")
            .withColumn(flag, F.coalesce(F.col("_rank") <= F.col("quota"), F.lit(False)))
            .drop("_rank", "quota"))


def stratified_holdout(df: DataFrame, fraction: float = VALID_FRACTION, label: str = LABEL,
                       seed: int = SEED, key: str = KEY) -> DataFrame:
    """Flag ``is_valid`` on exactly ceil(fraction x n) rows in class proportion."""
    target = F.ceil(F.lit(float(fraction)) * F.sum("_cnt").over(Window.partitionBy()))
    return stratified_sample_flag(df, target, label, seed, key, "is_valid")


def stratified_row_cap(df: DataFrame, cap: int = 120_000, label: str = LABEL, seed: int = SEED,
                       key: str = KEY) -> DataFrame:
    """Exactly ``cap`` rows in class proportion; all rows if cap <= 0 or n <= cap."""
    if cap <= 0:
        return df
    n_col = F.sum("_cnt").over(Window.partitionBy())
    target = F.least(F.lit(int(cap)).cast("long"), n_col)
    return stratified_sample_flag(df, target, label, seed, key, "_keep").where("_keep").drop("_keep")


def uniform_row_cap(df: DataFrame, cap: int = 50_000, seed: int = SEED, key: str = KEY) -> DataFrame:
    """Exactly min(cap, n) rows chosen by seeded hash, no strata; all rows when cap is 0."""
    if cap <= 0:
        return df
    r = _ranked(df, [], seed, key)
    return r.where(F.col("_rank") <= cap).drop("_rank")


def stratified_folds(df: DataFrame, requested: int = 5, label: str = LABEL, seed: int = SEED,
                     key: str = KEY) -> DataFrame:
    """``fold`` in 0..k-1 with k = min(max(3, requested), max(2, minority count));
    within a class fold sizes differ by at most one."""
    counts = df.groupBy(label).agg(F.count("*").alias("_cnt"))
    k = counts.agg(F.least(F.lit(max(3, int(requested))), F.greatest(F.lit(2), F.min("_cnt"))).alias("_k"))
    r = _ranked(df, [label], seed, key)
    return (r.crossJoin(F.broadcast(k))
            .withColumn("fold", F.pmod(F.col("_rank") - 1, F.col("_k")).cast("int"))
            .drop("_rank", "_k"))


def oot_flags(df: DataFrame, time_col: str = TIME_COLUMN, fraction: float = OOT_FRACTION,
              min_valid: int = MIN_VALID_TIMES) -> DataFrame:
    """``is_oot``: time >= the (1 - fraction) quantile of the non-null times.

    Off (all false) when the fraction is outside (0, 0.5), the column is
    absent, or fewer than ``min_valid`` times are present.  NULL times never
    go out of time.
    """
    if not (0.0 < fraction < 0.5) or time_col not in df.columns:
        return df.withColumn("is_oot", F.lit(False))
    t = df.select(F.col(time_col).cast("double").alias("_t"))
    q = exact_quantiles(t, [], "_t", [1.0 - fraction]).select(F.col("m").alias("_m"), F.col("value").alias("_q"))
    q = q.agg(F.max("_m").alias("_m"), F.max("_q").alias("_q"))  # one row even without any time
    # One row: broadcast.
    return (df.crossJoin(F.broadcast(q))
            .withColumn("is_oot", F.coalesce((F.col("_m") >= min_valid)
                                             & (F.col(time_col).cast("double") >= F.col("_q")), F.lit(False)))
            .drop("_m", "_q"))


def split_summary(flags: DataFrame, label: str = LABEL, time_col: str = TIME_COLUMN,
                  fraction: float = OOT_FRACTION) -> DataFrame:
    """Whether the out-of-time split is kept (it marks rows and both sides hold
    both classes) and the sizes of each side."""
    y = F.col(label)
    s = flags.agg(F.count("*").alias("n"), F.count_if(F.col("is_oot")).alias("oot"),
                  F.count_if(F.col("is_oot") & (y == 0)).alias("o0"), F.count_if(F.col("is_oot") & (y == 1)).alias("o1"),
                  F.count_if(~F.col("is_oot") & (y == 0)).alias("d0"),
                  F.count_if(~F.col("is_oot") & (y == 1)).alias("d1"))
    kept = (F.col("oot") > 0) & (F.col("o0") > 0) & (F.col("o1") > 0) & (F.col("d0") > 0) & (F.col("d1") > 0)
    return s.select(kept.alias("oot_enabled"), F.lit(time_col).alias("oot_time_column"),
                    F.lit(float(fraction)).alias("oot_fraction_requested"),
                    F.when(kept, F.col("oot")).otherwise(0).cast("long").alias("oot_rows"),
                    F.when(kept, F.col("oot") / F.col("n")).alias("oot_fraction_effective"),
                    F.when(kept, F.col("n") - F.col("oot")).otherwise(F.col("n")).cast("long").alias("development_rows"))


def modeling_splits(labelled: DataFrame, label: str = LABEL, key: str = KEY, time_col: str = TIME_COLUMN,
                    oot_fraction: float = OOT_FRACTION, valid_fraction: float = VALID_FRACTION,
                    seed: int = SEED, row_cap: int = 0) -> DataFrame:
    """``split`` = 'oot' (most recent by the time stand-in), 'valid' (exact
    stratified share of the rest) or 'train', for each labelled row."""
    base = labelled.select(key, F.col(label).cast("int").alias(label),
                           *([time_col] if time_col in labelled.columns else []))
    if row_cap > 0:
        base = uniform_row_cap(base, row_cap, seed, key)
    flagged = oot_flags(base, time_col, oot_fraction)
    oot = flagged.where(F.col("is_oot")).select(key, label, F.lit("oot").alias("split"))
    dev = flagged.where(~F.col("is_oot")).select(key, label)
    held = stratified_holdout(dev, valid_fraction, label, seed, key)
    dev_split = held.select(key, label, F.when(F.col("is_valid"), "valid").otherwise("train").alias("split"))
    return dev_split.unionByName(oot)


MONITORED_COLUMNS = FAIRNESS_COLUMNS


def monitor_columns(rows: DataFrame, columns: list[str] = MONITORED_COLUMNS, key: str = KEY,
                    split_col: str = "split", split: str = "valid") -> DataFrame:
    """The monitored group columns that exist, for the rows of one split, keyed
    by id -- the input of fairness reports on freshly scored validation rows."""
    present = [c for c in columns if c in rows.columns]
    return rows.where(F.col(split_col) == split).select(key, *present)
