"""Report sinks: ranked CSV reports and JSON-lines explanation records."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report_csv(df: DataFrame, path: str, *, order_by=None, top_n: int | None = None) -> str:
    """Write a ranked report as one headed CSV (no index column).

    Reports are bounded (a top-n list), so they are written as a single file
    that analysts can open directly.
    """
    out = df
    if order_by is not None:
        out = out.orderBy(*order_by)
    if top_n is not None:
        out = out.limit(int(top_n))
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def write_json_records(df: DataFrame, path: str) -> str:
    """Write one JSON object per row (JSON lines), in parallel, one file per partition."""
    df.write.mode("overwrite").json(path)
    return path
