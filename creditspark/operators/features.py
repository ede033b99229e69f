"""Applicant features: business ratios, history aggregates and the modelling frame.

History tables are many-to-one children of the application (bureau credits,
previous applications, monthly POS / card snapshots, instalment payments).
Each is collapsed to one row per applicant with mean / max / min of its
numeric columns and a row count, *before* joining, so every join is
one-to-one on ``SK_ID_CURR``.  The aggregates are algebraic, so Spark's
map-side partial aggregation absorbs hot applicants (one pooled account can
own a tenth of all instalment rows) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditspark.functions.arith import EMPLOYMENT_SENTINEL, clip_at_zero, days_to_years, safe_divide

KEY = "SK_ID_CURR"
LABEL = "TARGET"
ORIGIN_FLAG = "is_train"

# Input columns aggregated per history table, and the output prefix.
BUREAU_COLUMNS = ["DAYS_CREDIT", "CREDIT_DAY_OVERDUE", "DAYS_CREDIT_ENDDATE", "AMT_CREDIT_MAX_OVERDUE",
                  "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE",
                  "CNT_CREDIT_PROLONG", "AMT_ANNUITY"]
PREVIOUS_COLUMNS = ["AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE",
                    "HOUR_APPR_PROCESS_START", "RATE_DOWN_PAYMENT", "DAYS_DECISION", "CNT_PAYMENT"]
POS_COLUMNS = ["MONTHS_BALANCE", "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "SK_DPD", "SK_DPD_DEF"]
INSTALLMENT_COLUMNS = ["DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT",
                       "NUM_INSTALMENT_NUMBER", "INST_DAYS_PAST_DUE", "INST_DAYS_EARLY", "INST_PAYMENT_GAP",
                       "INST_PAYMENT_RATIO"]
CARD_COLUMNS = ["MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_CURRENT",
                "AMT_INST_MIN_REGULARITY", "AMT_PAYMENT_CURRENT", "AMT_TOTAL_RECEIVABLE", "CNT_DRAWINGS_CURRENT",
                "SK_DPD", "SK_DPD_DEF"]

# table name -> (prefix, aggregated columns), in join order.
HISTORY_TABLES: dict[str, tuple[str, list[str]]] = {
    "bureau": ("bureau", BUREAU_COLUMNS),
    "previous_application": ("prev", PREVIOUS_COLUMNS),
    "pos_cash_balance": ("pos", POS_COLUMNS),
    "installments_payments": ("inst", INSTALLMENT_COLUMNS),
    "credit_card_balance": ("cc", CARD_COLUMNS),
}

AGGREGATES = {"mean": F.avg, "max": F.max, "min": F.min}

BUSINESS_FEATURES = ["AGE_YEARS", "EMPLOYED_YEARS", "CREDIT_TO_INCOME_RATIO", "ANNUITY_TO_INCOME_RATIO",
                     "CREDIT_TO_GOODS_RATIO", "ANNUITY_TO_CREDIT_RATIO", "EMPLOYED_TO_AGE_RATIO",
                     "INCOME_PER_FAMILY_MEMBER"]
# derived ratio -> (numerator, denominator)
RATIOS = {
    "CREDIT_TO_INCOME_RATIO": ("AMT_CREDIT", "AMT_INCOME_TOTAL"),
    "ANNUITY_TO_INCOME_RATIO": ("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    "CREDIT_TO_GOODS_RATIO": ("AMT_CREDIT", "AMT_GOODS_PRICE"),
    "ANNUITY_TO_CREDIT_RATIO": ("AMT_ANNUITY", "AMT_CREDIT"),
    "EMPLOYED_TO_AGE_RATIO": ("DAYS_EMPLOYED", "DAYS_BIRTH"),
    "INCOME_PER_FAMILY_MEMBER": ("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
}


def add_business_features(df: DataFrame) -> DataFrame:
    """Unemployed sentinel to NULL, then age / employment years and six ratios.

    ``DAYS_EMPLOYED = 365243`` becomes NULL *before* anything is derived from
    it.  A feature whose inputs are not all present is not produced.
    """
    cols = set(df.columns)
    if "DAYS_EMPLOYED" in cols:
        df = df.withColumn("DAYS_EMPLOYED", F.when(F.col("DAYS_EMPLOYED") != EMPLOYMENT_SENTINEL,
                                                   F.col("DAYS_EMPLOYED")))
    new = {}
    if "DAYS_BIRTH" in cols:
        new["AGE_YEARS"] = days_to_years("DAYS_BIRTH")
    if "DAYS_EMPLOYED" in cols:
        new["EMPLOYED_YEARS"] = days_to_years("DAYS_EMPLOYED")
    for name, (num, den) in RATIOS.items():
        if num in cols and den in cols:
            new[name] = safe_divide(num, den)
    return df.withColumns(new) if new else df


def add_installment_behavior(df: DataFrame) -> DataFrame:
    """Per-payment lateness, earliness (both at least 0, NULL when unpaid), gap and ratio."""
    cols = set(df.columns)
    new = {}
    if {"DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT"} <= cols:
        late = F.col("DAYS_ENTRY_PAYMENT").cast("double") - F.col("DAYS_INSTALMENT").cast("double")
        new["INST_DAYS_PAST_DUE"] = clip_at_zero(late)
        new["INST_DAYS_EARLY"] = clip_at_zero(-late)
    if {"AMT_PAYMENT", "AMT_INSTALMENT"} <= cols:
        new["INST_PAYMENT_GAP"] = F.col("AMT_PAYMENT").cast("double") - F.col("AMT_INSTALMENT").cast("double")
        new["INST_PAYMENT_RATIO"] = safe_divide("AMT_PAYMENT", "AMT_INSTALMENT")
    return df.withColumns(new) if new else df


def aggregate_history(df: DataFrame, prefix: str, columns: list[str], key: str = KEY,
                      aggregates=("mean", "max", "min")) -> DataFrame:
    """One row per non-null key: ``{prefix}_{col}_{agg}`` ignoring NULLs, then
    ``{prefix}_record_count`` over all the key's rows.  Absent columns are skipped."""
    present = [c for c in dict.fromkeys(columns) if c in df.columns and c != key]
    exprs = [AGGREGATES[a](F.col(c).cast("double")).alias(f"{prefix}_{c}_{a}")
             for c in present for a in aggregates]
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(*exprs, F.count("*").alias(f"{prefix}_record_count")))


def history_features(table: str, df: DataFrame, key: str = KEY) -> DataFrame:
    """The preset aggregate of one named history table."""
    prefix, columns = HISTORY_TABLES[table]
    if table == "installments_payments":
        df = add_installment_behavior(df)
    return aggregate_history(df, prefix, columns, key)


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """All labelled and unlabelled rows by column name; ``is_train`` marks the origin."""
    return (train.withColumn(ORIGIN_FLAG, F.lit(True))
            .unionByName(test.withColumn(ORIGIN_FLAG, F.lit(False)), allowMissingColumns=True))


def auxiliary_features(base: DataFrame, histories: dict[str, DataFrame], key: str = KEY) -> DataFrame:
    """Left-join each history aggregate, in order, onto the distinct applicant ids.

    An applicant with no history rows gets NULL aggregates and a NULL count.
    An empty history table adds no columns (checked with a one-row probe).
    """
    out = base.select(key).distinct()
    for table, (_, _cols) in HISTORY_TABLES.items():
        df = histories.get(table)
        if df is None or key not in df.columns or df.isEmpty():
            continue
        out = out.join(history_features(table, df, key), on=key, how="left")
    return out


def modeling_frame(train: DataFrame, test: DataFrame, histories: dict[str, DataFrame] | None = None,
                   include_auxiliary: bool = True, key: str = KEY) -> DataFrame:
    """Applications of both origins with business features and history
    aggregates, flagged by ``is_train``.

    History aggregates are computed once per table and joined one-to-one;
    rows keep the applications' partitioning until the joins shuffle on the
    key, and AQE broadcasts any aggregate that turns out small.
    """
    frame = add_business_features(union_train_test(train, test))
    if include_auxiliary and histories:
        aux = auxiliary_features(frame.select(key), histories, key)
        frame = frame.join(aux, on=key, how="left")
    return frame


def split_by_origin(frame: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The labelled part (integer label) and the unlabelled part (label all NULL)."""
    train = frame.where(F.col(ORIGIN_FLAG)).drop(ORIGIN_FLAG).withColumn(LABEL, F.col(LABEL).cast("int"))
    test = (frame.where(~F.col(ORIGIN_FLAG)).drop(ORIGIN_FLAG)
            .withColumn(LABEL, F.lit(None).cast("int")))
    return train, test


def dataset_profile(train: DataFrame, test: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows, columns, default rate and class counts of the two modelling parts."""
    t = train.agg(F.count("*").alias("train_rows"), F.avg(F.col(label).cast("double")).alias("target_rate"),
                  F.count_if(F.col(label) == 0).alias("target_count_0"),
                  F.count_if(F.col(label) == 1).alias("target_count_1"))
    u = test.agg(F.count("*").alias("test_rows"))
    return t.crossJoin(u).select(
        "train_rows", F.lit(len(train.columns)).cast("long").alias("train_columns"),
        "test_rows", F.lit(len(test.columns)).cast("long").alias("test_columns"),
        "target_rate", "target_count_0", "target_count_1")


def balanced_class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """``n / (k x class count)`` per label value present (NULL labels ignored)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).cast("int").alias(label)) \
        .agg(F.count("*").alias("row_count"))
    totals = counts.agg(F.sum("row_count").alias("_n"), F.count("*").alias("_k"))
    # At most a handful of classes: a one-row broadcast.
    return counts.crossJoin(F.broadcast(totals)).select(
        label, "row_count", (F.col("_n") / (F.col("_k") * F.col("row_count"))).alias("class_weight"))


def with_class_weights(df: DataFrame, label: str = LABEL, weight_col: str = "class_weight") -> DataFrame:
    """Attach each row's balanced class weight."""
    w = balanced_class_weights(df, label).select(label, F.col("class_weight").alias(weight_col))
    return df.join(F.broadcast(w), on=label, how="left")
