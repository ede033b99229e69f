"""Features that give away a protected attribute although that was kept out of training.

Every feature is measured against every attribute by the share of its variance
that the attribute explains.  The applicants are read once: their features are
listed under each other and reduced to counts, means and variances by feature
and combination of attribute values before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditspark.functions.arith import is_finite
from creditspark.session import materialize


def _share(explained: Column, total: Column, *varied: Column) -> Column:
    """``explained / total`` within [0, 1]; null unless everything that must vary does."""
    known = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(explained, total)))
    return F.when(F.least(*(v.cast("int") for v in varied)) == 1, known)


def _by_category(cells: DataFrame, categories: list[str]) -> DataFrame:
    """Sum of squares between an attribute's groups over the total."""
    entries = F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in categories))
    cells = cells.select("feature", "n", "mean", "variance", "low", "high", F.inline(entries)).where("value is not null")
    mean = lambda *keys: (F.sum(F.col("n") * F.col("mean")).over(Window.partitionBy(*keys)) / F.sum("n").over(Window.partitionBy(*keys)))
    centred = (cells.withColumn("own", mean("feature", "attribute", "value")).withColumn("all", mean("feature", "attribute")))
    between = F.sum(F.col("n") * (F.col("own") - F.col("all")) ** 2)
    total = F.sum(F.col("n") * (F.col("variance") + (F.col("mean") - F.col("all")) ** 2))
    return centred.groupBy("feature", "attribute").agg(
        F.sum("n").alias("applicant_count"),
        _share(between, total, F.min("low") < F.max("high"), F.min("value") < F.max("value")).alias("association"))


def _by_number(cells: DataFrame, number: str) -> DataFrame:
    """Squared linear correlation with a numeric attribute."""
    of = lambda name: F.col(f"_{number}")[name]
    whole = Window.partitionBy("feature")
    mean = lambda name: F.sum(of("n") * of(name)).over(whole) / F.sum(of("n")).over(whole)
    cells = (cells.where(of("n") > 0).withColumn("dx", of("x") - mean("x")).withColumn("dy", of("y") - mean("y")))
    product = F.sum(of("n") * (of("xy") + F.col("dx") * F.col("dy")))
    squares = [F.sum(of("n") * (of(v) + F.col(d) ** 2)) for v, d in (("xx", "dx"), ("yy", "dy"))]
    return cells.groupBy("feature").agg(
        F.lit(number).alias("attribute"), F.sum(of("n")).alias("applicant_count"),
        _share((product / F.sqrt(squares[0])) ** 2, squares[1], F.min(of("low_x")) < F.max(of("high_x")),
               F.min(of("low_y")) < F.max(of("high_y"))).alias("association"))


def proxy_associations(applicants: DataFrame, features: list[str], categories: list[str], numbers: list[str]) -> DataFrame:
    """``feature, attribute, applicant_count, association`` for every feature and protected attribute.

    ``association`` is the share, from 0 to 1, of the feature's variance that the
    attribute explains: between the groups of a category, or linearly for a
    number.  It covers the applicants with a finite feature value and a known
    attribute, whom ``applicant_count`` counts, and is null where either has
    fewer than two distinct values.  A pair that no applicant has is listed with
    a count of 0.
    """
    listed = F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("x")) for name in features))
    rows = (applicants.select(*(F.col(c).cast("string").alias(c) for c in categories),
                              *(F.col(c).cast("double").alias(c) for c in numbers), F.inline(listed)).where(is_finite("x")))

    def with_number(name: str) -> Column:
        y = F.when(is_finite(name), F.col(name))
        x = F.when(y.isNotNull(), F.col("x"))
        parts = {"n": F.count(y), "x": F.avg(x), "y": F.avg(y), "xy": F.covar_pop(x, y), "xx": F.var_pop(x), "yy": F.var_pop(y),
                 "low_x": F.min(x), "high_x": F.max(x), "low_y": F.min(y), "high_y": F.max(y)}
        return F.struct(*(part.alias(key) for key, part in parts.items())).alias(f"_{name}")

    cells = materialize(rows.groupBy("feature", *categories).agg(
        F.count("*").alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("variance"), F.min("x").alias("low"),
        F.max("x").alias("high"), *map(with_number, numbers)))  # read once for each kind of attribute
    found = _by_category(cells, categories) if categories else None
    for number in numbers:
        by_number = _by_number(cells, number)
        found = by_number if found is None else found.unionByName(by_number)
    pairs = applicants.sparkSession.createDataFrame([(f, a) for f in features for a in (*categories, *numbers)],
                                                    "feature string, attribute string")
    return (pairs.join(found, ["feature", "attribute"], "left")
            .select("feature", "attribute", F.coalesce("applicant_count", F.lit(0)).alias("applicant_count"), "association"))
