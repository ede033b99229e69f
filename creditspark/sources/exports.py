"""The lender's CSV exports as typed tables, with a profile of every column.

Exports carry no types and mark missing values in many ways.  A column is
numeric if every value that is there is a number, and text otherwise.  An absent
history export is a lender without that history; an export that is there but
torn or empty stops the job, as silently losing history would change features.
"""

from __future__ import annotations

import os
import warnings
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.session import materialize
from creditspark.sources.tables import CSV_NULL_TOKENS

NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"


class ExportError(RuntimeError):
    """An export is missing though required, or cannot be read."""


def open_export(spark: SparkSession, path: str) -> DataFrame | None:
    """The export's cells as text, or None if there is no such file.

    Records are single lines in which ``""`` inside quotes stands for a quote.
    Reading fails at a record whose number of fields differs from the header's.
    """
    reader = spark.read.options(header=True, mode="FAILFAST", escape='"', columnPruning=False, enforceSchema=False)
    try:
        export = reader.csv(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if not export.columns:
        raise ExportError(f"{path} has no header")
    return export


def _present(name: str) -> Column:
    """The cell, or null if it is one of the missing-value tokens, quoted or not."""
    cell = F.col(f"`{name}`")
    return F.when(~cell.isin(*CSV_NULL_TOKENS), cell)


def profile_export(export: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column, all from one pass: ``table_name, column_name, kind, row_count, missing_count, mean``, and
    ``whole``, whether all numbers are integers."""
    entries = []
    for name in columns:
        cell = _present(name)
        number = F.when(cell.rlike(NUMBER), cell.try_cast("double"))
        finite = F.when(F.abs(number) < float("inf"), number)
        text = F.count(cell) > F.count(number)
        entries.append(F.struct(
            F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
            F.when(text, "string").otherwise("numeric").alias("kind"), F.count("*").alias("row_count"),
            (F.count("*") - F.count(cell)).alias("missing_count"), F.when(~text, F.avg(finite)).alias("mean"),
            (F.count(cell) == F.count(F.when(cell.rlike(r"^-?[0-9]{1,18}$"), 1))).alias("whole")))
    return export.agg(F.array(*entries).alias("columns")).select(F.inline("columns"))


def ingest_exports(spark: SparkSession, export_dir: str, output_dir: str, applications: list[str],
                   histories: dict[str, list[str]]) -> DataFrame:
    """Write ``{export_dir}/{table}.csv`` as the typed table ``{output_dir}/{table}.parquet`` and profile its columns.

    ``applications`` are read whole and must be there.  Of each of the
    ``histories`` the named columns are read, as far as they exist; without its
    file there is a warning and no table.  The profile has one row per table and
    column read; ``mean`` covers the finite numbers.  ``output_dir`` must not
    hold these tables yet.
    """
    exports: dict[str, tuple[DataFrame, list[str]]] = {}
    for table in [*applications, *histories]:
        path = os.path.join(export_dir, f"{table}.csv")
        export = open_export(spark, path)
        if export is not None:
            wanted = histories.get(table, export.columns)
            exports[table] = export, [c for c in dict.fromkeys(wanted) if c in export.columns]
        elif table in histories:
            warnings.warn(f"no export {path}: its history is left out", stacklevel=2)
        else:
            raise ExportError(f"no export {path}")
    profiles = [profile_export(export, table, columns) for table, (export, columns) in exports.items() if columns]
    profile = materialize(reduce(DataFrame.union, profiles))
    types = {(r["table_name"], r["column_name"]): "string" if r["kind"] == "string" else "bigint" if r["whole"] and r["mean"] is not None
             else "double" for r in profile.collect()}  # one row for each column
    for table, (export, columns) in exports.items():
        if columns:
            typed = export.select(*(_present(c).cast(types[table, c]).alias(c) for c in columns))
            typed.write.parquet(os.path.join(output_dir, f"{table}.parquet"))
    return profile.drop("whole")
