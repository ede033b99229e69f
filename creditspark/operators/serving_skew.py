"""Feature values that clients send for scoring against those the batch job computes for the same applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.sources.requests import parse_request_body

TOLERANCE = 1e-9


def serving_skew(requests: DataFrame, frame: DataFrame, features: list[str], key: str = "SK_ID_CURR") -> DataFrame:
    """For each feature: how many requests send it, how many applicants have it in batch, and where the two differ.

    ``requests`` has ``request_id``, ``key`` and the JSON ``body``; rows equal in
    all three count once, and unreadable requests and those of applicants
    outside ``frame`` are left out.  A text value never equals a number; numbers
    differ if they are more than ``TOLERANCE`` of the larger one apart.
    ``mean_abs_difference`` is null for text.  Every feature has a row, sent or not.

    Each request meets its applicant once; its features are then counted where
    they are, and only counts are shuffled.
    """
    sent, error = parse_request_body(F.col("body"))
    parsed = requests.select("request_id", key, "body").distinct().select(key, sent.alias("_sent"), error.alias("_error")).where("_error is null")
    text = {f.name for f in frame.schema if isinstance(f.dataType, T.StringType)}
    entries = F.array(*(F.struct(
        F.lit(name).alias("feature"), F.lit(name in text).alias("text"), F.map_contains_key("_sent", name).alias("sent"),
        F.try_element_at("_sent", F.lit(name)).alias("a"), (F.lit(None) if name in text else F.col(name)).cast("double").alias("b"),
        (F.col(name).isNotNull() if name in text else ~F.isnan(F.coalesce(F.col(name).cast("double"), F.lit(float("nan"))))).alias("known"))
        for name in features))
    rows = parsed.join(frame.select(key, *features), key).select(F.inline(entries))
    both, gap = F.col("sent") & F.col("known"), F.abs(F.col("a") - F.col("b"))
    apart = F.col("text") | (gap > F.greatest(F.abs("a"), F.abs("b")) * TOLERANCE)
    counts = rows.groupBy("feature").agg(
        F.count("*").alias("request_count"), F.count_if("sent").alias("sent_count"), F.count_if("known").alias("batch_count"),
        F.count_if(both).alias("both_count"), F.count_if(both & apart).alias("mismatch_count"),
        F.avg(F.when(both & ~F.col("text"), gap)).alias("mean_abs_difference"))
    names = frame.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    return names.join(counts, "feature", "left").na.fill(0, [c for c in counts.columns if c.endswith("_count")])
