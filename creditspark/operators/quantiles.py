"""Exact quantiles by counting values in ever narrower ranges.

Each pass counts every open range in bins and keeps, for each bin, its count,
least and greatest value.  Only these few rows are shuffled and reach the
driver, however many rows and distinct values the table has.  The bin that
holds a wanted rank is the next pass's range.  Bins are of equal width in one
pass and of equal width in logarithms in the next, so far outliers cost little.
Two or three passes find most quantiles; a pass always sets a range's least and
greatest value apart, so the search ends on any values.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from creditspark.operators.curves import row_count

N_BINS = 256


def _equal(a: float, b: float) -> bool:
    """Equal as Spark sees it, where NaN is one value, the greatest."""
    return a == b or (math.isnan(a) and math.isnan(b))


@dataclass
class _Search:
    """The values at positions ``rank`` and ``following`` of a group in ascending order.

    Both lie in ``least`` to ``greatest``, and ``before`` values of the group are smaller.
    """

    group: tuple
    rank: int
    following: int
    least: float
    greatest: float
    before: int = 0
    found: tuple[float, float] | None = None

    def narrow(self, bins: list) -> None:
        """Go on in the bin that holds both positions; if they part, the values are the bins' neighbouring edges."""
        before, lower = self.before, None
        for b in bins:
            if lower is None and self.rank < before + b["n"]:
                if self.following < before + b["n"]:
                    self.least, self.greatest, self.before = b["least"], b["greatest"], before
                    if _equal(b["least"], b["greatest"]):
                        self.found = b["least"], b["least"]
                    return
                lower = b["greatest"]
            elif lower is not None:
                self.found = lower, b["least"]
                return
            before += b["n"]


def _bin(n_bins: int, logarithmic: bool):
    """The bin of ``_x`` in its range: the first holds the least value alone, the last the greatest."""
    x = F.col("_x")
    place = F.signum(x) * F.log1p(F.abs(x)) if logarithmic else x
    inner = F.floor((place - F.col("_start")) * F.col("_scale"))
    return (F.when(x == F.col("_least"), 0).when(x == F.col("_greatest"), n_bins - 1)
            .when(F.col("_scale") == 0, 1).otherwise(1 + F.greatest(F.lit(0), F.least(inner, F.lit(n_bins - 3)))))


def _start_and_scale(least: float, greatest: float, n_bins: int, logarithmic: bool) -> tuple[float, float]:
    """Where a range starts and its bins in a unit; 0 if its width is infinite or too small to divide."""
    if logarithmic:
        least, greatest = (math.copysign(math.log1p(abs(x)), x) for x in (least, greatest))
    width = greatest - least
    return least, (n_bins - 2) / width if math.isfinite(width) and width > 1e-300 else 0.0


def _small_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """Rows of the driver as a table; through Arrow they need no Python worker."""
    columns = [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(to_arrow_schema(schema))]
    return spark.createDataFrame(pa.Table.from_arrays(columns, names=schema.names), schema)


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: list[float], n_bins: int = N_BINS) -> DataFrame:
    """Exact quantiles at ``probs`` per group, linearly interpolated between
    order statistics at position ``q x (m - 1)`` of the ``m`` non-null values.

    Returns ``by..., qi (index into probs), q, m, value``.  Rows may stand for
    several equal ones by a ``row_count``.  The groups must be few (columns,
    models, months), as the driver follows each.  ``df`` is read once a pass, so
    materialise it first if it is costly.
    """
    values = (df.select(*by, F.col(value).cast("double").alias("_x"), row_count(df).alias("_n"))
              .where(F.col("_x").isNotNull()))
    summary = (F.sum("_n").alias("n"), F.min("_x").alias("least"), F.max("_x").alias("greatest"))
    searches, sizes = [], {}
    for r in values.groupBy(*by).agg(*summary).where("n > 0").collect():
        group = tuple(r[c] for c in by)
        sizes[group] = r["n"]
        for q in probs:
            position = float(q) * (r["n"] - 1)
            searches.append(_Search(group, math.floor(position), math.ceil(position), r["least"], r["greatest"],
                                    found=(r["least"],) * 2 if _equal(r["least"], r["greatest"]) else None))
    types = [df.select(c).schema[0] for c in by]
    logarithmic = False
    while still := [s for s in searches if s.found is None]:
        ranges = defaultdict(list)
        for s in still:
            ranges[s.group, s.least, s.greatest].append(s)
        rows = [(*group, i, least, greatest, *_start_and_scale(least, greatest, n_bins, logarithmic))
                for i, (group, least, greatest) in enumerate(ranges)]
        # At most one row for each group and quantile, so it is broadcast.
        table = _small_table(df.sparkSession, rows, T.StructType(
            [T.StructField(f"_by{i}", f.dataType) for i, f in enumerate(types)]
            + [T.StructField("_range", T.IntegerType())]
            + [T.StructField(c, T.DoubleType()) for c in ("_least", "_greatest", "_start", "_scale")]))
        inside = F.col("_x").between(F.col("_least"), F.col("_greatest"))
        for i, c in enumerate(by):
            inside = inside & F.col(c).eqNullSafe(F.col(f"_by{i}"))
        counts = (values.join(F.broadcast(table), on=inside).groupBy("_range", _bin(n_bins, logarithmic).alias("_bin"))
                  .agg(*summary).collect())
        bins = defaultdict(list)
        for r in sorted(counts, key=lambda r: (r["_range"], r["_bin"])):
            bins[r["_range"]].append(r)
        for i, waiting in enumerate(ranges.values()):
            for s in waiting:
                s.narrow(bins[i])
        logarithmic = not logarithmic
    out = []
    for i, s in enumerate(searches):
        qi, m = i % len(probs), sizes[s.group]
        q = float(probs[qi])
        low, high = s.found
        out.append((*s.group, qi, q, m, low if low == high else low + (high - low) * (q * (m - 1) - s.rank)))
    return _small_table(df.sparkSession, out, T.StructType(types + [
        T.StructField("qi", T.IntegerType()), T.StructField("q", T.DoubleType()), T.StructField("m", T.LongType()),
        T.StructField("value", T.DoubleType())]))
