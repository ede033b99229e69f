"""Table scans.

Tables are Parquet folders or files named ``{name}.parquet`` under a data
folder.  Scans select by column *name* and cast, never bind by position, so a
reordered or widened file still reads correctly; Catalyst pushes the selected
columns and any later filter into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Missing-value tokens a CSV export may carry; 'XNA' is a real category value.
CSV_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
                   "NaN", "None", "n/a", "nan", "null")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_csv(spark: SparkSession, path: str, *, infer: bool = True) -> DataFrame:
    """Read a headed CSV; missing-value tokens become NULL before types are chosen.

    With ``infer``, a column whose other values are all numbers is ``bigint`` or
    ``double``, whatever tokens stand for its missing values.  Raises if the path
    does not exist or cannot be read, like any required input.
    """
    raw = spark.read.csv(path, header=True, mode="PERMISSIVE")
    values = {name: F.col(f"`{name}`") for name in raw.columns}
    clean = raw.select(*(F.when(~F.trim(c).isin(*CSV_NULL_TOKENS), c).alias(n) for n, c in values.items()))
    if not infer:
        return clean
    counts = clean.agg(*(F.count(x).alias(f"{i}_{kind}") for i, c in enumerate(values.values()) for kind, x in (
        ("all", c), ("bigint", F.trim(c).try_cast("bigint")), ("double", F.trim(c).try_cast("double"))))).first()
    kinds = [next((k for k in ("bigint", "double") if 0 < counts[f"{i}_all"] == counts[f"{i}_{k}"]), None)
             for i in range(len(values))]
    return clean.select(*((F.trim(c).cast(k) if k else c).alias(n) for (n, c), k in zip(values.items(), kinds)))


def scan_optional_columns(spark: SparkSession, df_or_path, key: str,
                          wanted: list[str]) -> DataFrame:
    """Key plus whichever wanted columns exist, each once, cast to double by name.

    ``df_or_path`` is a DataFrame or a Parquet path.  A missing path, a table
    without the key, or a table with none of the wanted columns gives an empty
    key-only table, so callers can still join it.
    """
    if isinstance(df_or_path, str):
        try:
            df = spark.read.parquet(df_or_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # only an absent file is "no data"
                raise
            return spark.createDataFrame([], T.StructType([T.StructField(key, T.LongType())]))
    else:
        df = df_or_path
    cols = set(df.columns)
    if key not in cols:
        return spark.createDataFrame([], T.StructType([T.StructField(key, T.LongType())]))
    present = []
    for c in wanted:
        if c in cols and c not in present and c != key:
            present.append(c)
    if not present:
        return df.select(F.col(key)).limit(0)
    return df.select(F.col(key), *[F.col(c).cast("double").alias(c) for c in present])
