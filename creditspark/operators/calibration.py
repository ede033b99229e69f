"""Scores mapped to the default rates that were really observed."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditspark.session import materialize

#: Each model is fitted by itself, one after another.
MOST_MODELS = 1000


def recalibrate(scored: DataFrame, by: str = "model_key") -> DataFrame:
    """``by, pd_score, row_count, default_count, calibrated_pd``: one row per model and distinct score.

    ``calibrated_pd`` is the isotonic regression of the outcomes on the scores:
    of all functions that never fall as the score rises, the one nearest to the
    outcomes.  Only the order of a model's scores matters, and the mean of its
    calibrated scores equals its default rate.  ``scored`` has ``by``, the score
    ``p`` and the outcome ``y``; a model without rows has no result.
    """
    counts = materialize(scored.groupBy(by, F.col("p").alias("pd_score")).agg(
        F.count("*").alias("row_count"), F.sum(F.col("y").cast("long")).alias("default_count")))
    rates = counts.withColumn("_rate", F.col("default_count") / F.col("row_count")).withColumn("_weight", F.col("row_count").cast("double"))
    models = [row[by] for row in counts.select(by).distinct().limit(MOST_MODELS + 1).collect()]
    if len(models) > MOST_MODELS:
        raise ValueError(f"more than {MOST_MODELS} models in column {by!r}")
    regression = IsotonicRegression(featuresCol="pd_score", labelCol="_rate", weightCol="_weight", predictionCol="calibrated_pd")
    found = counts.withColumn("calibrated_pd", F.lit(None).cast("double")).limit(0)
    for model in models:
        own = rates.where(F.col(by).eqNullSafe(F.lit(model)))
        found = found.union(regression.fit(own).transform(own).select(*found.columns))
    return found
