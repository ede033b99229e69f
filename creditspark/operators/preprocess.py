"""Model preprocessing fitted on training rows: median / mode fills and one-hot indicators.

Only the fitted parameters (one fill per column, the category lists) reach
the driver; applying them is a single projection of built-in expressions,
so scoring stays inside whole-stage code generation and needs no shuffle.
Feature names follow ``num__{column}`` and ``cat__{column}_{value}``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.operators.quantiles import exact_quantiles

KEY = "SK_ID_CURR"
LABEL = "TARGET"
PROTECTED = ["CODE_GENDER", "NAME_FAMILY_STATUS", "DAYS_BIRTH", "AGE_YEARS", "FLAG_OWN_REALTY"]
#: Features computed from a protected column give it away, so no model is trained on them.
DERIVED_FROM_PROTECTED = ["EMPLOYED_TO_AGE_RATIO"]
#: Distinct categories of all string columns that one model may have indicators for.
MOST_CATEGORIES = 10_000
EXCLUDED = [KEY, LABEL, "is_train"]


def feature_columns(df: DataFrame, protected=PROTECTED, excluded=EXCLUDED) -> tuple[list[str], list[str]]:
    """(numeric, categorical) feature columns in input order: strings are
    categorical, everything else numeric; id, label and protected columns are left out."""
    drop = set(protected) | set(excluded)
    num, cat = [], []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        (cat if isinstance(f.dataType, T.StringType) else num).append(f.name)
    return num, cat


def fit_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, fill_value)``: exact median of each column's non-null values;
    all-NULL columns are left out."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])
    long = df.select(F.inline(arr)).where(F.col("x").isNotNull())
    q = exact_quantiles(long, ["column_name"], "x", [0.5])
    return q.select("column_name", F.col("value").alias("fill_value"))


def fit_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, fill_value, frequency)``: most frequent non-null value,
    ties to the smallest in binary order."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns])
    counts = (df.select(F.inline(arr)).where(F.col("v").isNotNull())
              .groupBy("column_name", "v").agg(F.count("*").alias("n")))
    best = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v"))).alias("_b"))
    return best.select("column_name", F.col("_b.v").alias("fill_value"), (-F.col("_b.neg")).alias("frequency"))


def fit_categories(df: DataFrame, columns: list[str], modes: DataFrame) -> DataFrame:
    """``(column_name, value)``: distinct values of each column after the mode fill."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns])
    long = df.select(F.inline(arr)).join(F.broadcast(modes.select("column_name", "fill_value")),
                                         on="column_name", how="left")
    return (long.select("column_name", F.coalesce("v", "fill_value").alias("value"))
            .where(F.col("value").isNotNull()).distinct())


@dataclass
class Preprocessor:
    """Fitted fills and categories; :meth:`transform` adds the feature array / vector."""
    numeric: list[str]
    medians: dict[str, float]
    categorical: list[str]
    modes: dict[str, str]
    categories: dict[str, list[str]] = field(default_factory=dict)

    @property
    def numeric_used(self) -> list[str]:
        return [c for c in self.numeric if c in self.medians]

    @property
    def categorical_used(self) -> list[str]:
        return [c for c in self.categorical if self.categories.get(c)]

    @property
    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in self.numeric_used]
        for c in self.categorical_used:
            names += [f"cat__{c}_{v}" for v in self.categories[c]]
        return names

    def feature_exprs(self, df: DataFrame) -> list[Column]:
        """One double expression per feature name; absent input columns read as missing."""
        cols = set(df.columns)
        out = []
        for c in self.numeric_used:
            src = F.col(c).cast("double") if c in cols else F.lit(None).cast("double")
            out.append(F.coalesce(src, F.lit(float(self.medians[c]))))
        for c in self.categorical_used:
            src = F.col(c).cast("string") if c in cols else F.lit(None).cast("string")
            filled = F.coalesce(src, F.lit(self.modes.get(c))) if self.modes.get(c) is not None else src
            for v in self.categories[c]:
                out.append(F.when(filled == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
        return out

    def transform(self, df: DataFrame, keep: list[str] | None = None, vector: bool = True,
                  array_col: str | None = None) -> DataFrame:
        keep = [c for c in (keep if keep is not None else [KEY, LABEL]) if c in df.columns]
        arr = F.array(*self.feature_exprs(df))
        out = df.select(*keep, arr.alias("_fa"))
        sel = [*keep]
        if vector:
            sel.append(array_to_vector(F.col("_fa")).alias("features"))
        if array_col:
            sel.append(F.col("_fa").alias(array_col))
        return out.select(*sel)

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "medians": self.medians, "categorical": self.categorical,
                           "modes": self.modes, "categories": self.categories})

    @classmethod
    def from_json(cls, text: str) -> "Preprocessor":
        d = json.loads(text)
        return cls(d["numeric"], d["medians"], d["categorical"], d["modes"], d["categories"])


def fit_preprocessor(train: DataFrame, protected=PROTECTED, excluded=EXCLUDED) -> Preprocessor:
    """Fit fills and categories on training rows only (three small aggregates)."""
    num, cat = feature_columns(train, protected, excluded)
    medians = {r["column_name"]: float(r["fill_value"]) for r in fit_medians(train, num).collect()} if num else {}
    modes_df = fit_modes(train, cat) if cat else None
    modes = {r["column_name"]: r["fill_value"] for r in modes_df.collect()} if cat else {}
    cats: dict[str, list[str]] = {}
    if cat:
        found = fit_categories(train, cat, modes_df).limit(MOST_CATEGORIES + 1).collect()
        if len(found) > MOST_CATEGORIES:
            raise ValueError(f"the string columns hold more than {MOST_CATEGORIES} categories; leave out free text")
        for r in found:
            cats.setdefault(r["column_name"], []).append(r["value"])
        # Ascending binary (UTF-8 byte) order, as Spark compares strings.
        cats = {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in cats.items()}
    return Preprocessor(num, medians, cat, modes, cats)


def one_hot_rows(df: DataFrame, categorical: list[str], modes: DataFrame, categories: DataFrame,
                 key: str = KEY) -> DataFrame:
    """Long-form indicators ``(key, column_name, indicator)`` for values seen in
    training; an unseen value yields no row for that column."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in categorical])
    long = (df.select(key, F.inline(arr))
            .join(F.broadcast(modes.select("column_name", "fill_value")), on="column_name", how="left")
            .select(key, "column_name", F.coalesce("v", "fill_value").alias("value")))
    # One value can be most rows' value, so the categories go to the rows if they are few, as they should be.
    if categories.limit(MOST_CATEGORIES + 1).count() <= MOST_CATEGORIES:
        categories = F.broadcast(categories)
    return (long.join(categories, on=["column_name", "value"], how="inner")
            .select(key, "column_name", F.concat(F.lit("cat__"), F.col("column_name"), F.lit("_"), F.col("value"))
                    .alias("indicator")))
