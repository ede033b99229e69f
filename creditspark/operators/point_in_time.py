"""History features as they were known when each decision was taken.

A model that is trained on what became known after a decision looks better than
it is.  Here every decision sees only history dated before its own day.

History is summed up by applicant and day first, and so are the days of the
decisions.  Running totals over an applicant's days then give all decisions their
features in one ordered pass: no decision is joined with single history rows,
and no applicant has more rows than days, however many records a pooled account
holds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditspark.operators.features import KEY

DAY = "_day"
#: History rows, at most, whose days one task sums up; a single applicant's days stay together.
ROWS_PER_PARTITION = 500_000


@dataclass(frozen=True)
class DatedHistory:
    """History ``rows``, the column ``day`` that dates them, and the aggregates (``mean``, ``max``, ``min``) of each
    column.  Named among the columns, ``day`` itself is counted from the decision."""

    rows: DataFrame
    prefix: str
    day: str
    columns: dict[str, tuple[str, ...]]

    def totals(self) -> dict[str, tuple[Column, str]]:
        """What is kept for each day, under its name: an aggregate of the rows, and the one that merges days."""
        kept = {f"_{self.prefix}_rows": (F.count("*"), "sum")}
        for column, aggregates in self.columns.items():
            value = F.col(column).cast("double")
            if "mean" in aggregates:
                kept[f"_{self.prefix}_{column}_sum"] = (F.sum(value), "sum")
                kept[f"_{self.prefix}_{column}_known"] = (F.count(value), "sum")
            for extreme in {"max", "min"} & set(aggregates):
                kept[f"_{self.prefix}_{column}_{extreme}"] = (getattr(F, extreme)(value), extreme)
        return kept

    def features(self) -> list[Column]:
        """The finished features of one decision, from the totals of all earlier days."""
        rows = F.col(f"_{self.prefix}_rows")
        found = [F.when(rows > 0, rows).alias(f"{self.prefix}_record_count")]
        for column, aggregates in self.columns.items():
            name = f"_{self.prefix}_{column}"
            for kind in aggregates:
                value = F.try_divide(F.col(f"{name}_sum"), F.col(f"{name}_known")) if kind == "mean" else F.col(f"{name}_{kind}")
                found.append((value - F.col(DAY) if column == self.day else value).alias(f"{self.prefix}_{column}_{kind}"))
        return found


def features_as_of(decisions: DataFrame, day: str, histories: list[DatedHistory], key: str = KEY) -> DataFrame:
    """``decisions`` with the features of all history of the same ``key`` dated strictly before ``day``.

    Every row of ``decisions`` stays.  ``{prefix}_record_count`` counts the rows
    of a history and is null, as are its other features, if there are none.
    Undated history and history without a key belong to no decision; a decision
    without a day or key has no history.
    """
    decisions = decisions.withColumn(DAY, F.col(day).cast("double"))
    days = decisions.select(key, DAY).where(F.col(key).isNotNull() & F.col(DAY).isNotNull()).distinct().withColumn("_asked", F.lit(True))
    merges = {"_asked": "max"}
    known_rows = [decisions, *(history.rows for history in histories)]
    parts = math.ceil(reduce(DataFrame.union, [rows.select(F.lit(1)) for rows in known_rows]).count() / ROWS_PER_PARTITION)
    for history in histories:
        totals = history.totals()
        merges |= {name: merge for name, (_, merge) in totals.items()}
        dated = history.rows.where(F.col(key).isNotNull() & F.col(history.day).isNotNull())
        days = days.unionByName(dated.groupBy(key, F.col(history.day).cast("double").alias(DAY)).agg(
            *(total.alias(name) for name, (total, _) in totals.items())), allowMissingColumns=True)
    # Dealt out by applicant once, for the merge of the histories and for the running totals.  The number of parts follows
    # the rows: days shuffle in few bytes but take far more memory in a task, so parts of equal bytes would be too large.
    merged = days.repartition(max(1, parts), key).groupBy(key, DAY).agg(*(getattr(F, merge)(name).alias(name) for name, merge in merges.items()))
    earlier = Window.partitionBy(key).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    known = merged.select(key, DAY, "_asked", *(getattr(F, merge)(name).over(earlier).alias(name)
                                                for name, merge in merges.items() if name != "_asked")).where("_asked")
    features = known.select(key, DAY, *(feature for history in histories for feature in history.features()))
    return decisions.join(features, [key, DAY], "left").select(
        *(c for c in decisions.columns if c != DAY), *(c for c in features.columns if c not in (key, DAY)))
