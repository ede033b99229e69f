"""Operators over served decisions (the decision log).

The decision log holds one row per request and model, possibly repeated
verbatim.  Rows with the same ``(model_key, request_id)`` are copies of each
other, so de-duplicating a projection that keeps both key columns equals
de-duplicating whole rows -- and avoids shuffling the reason-code arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditspark.functions.arith import is_probability

TIERS = ("AUTO_APPROVE", "MANUAL_REVIEW", "AUTO_DECLINE")
AUTO_APPROVE_T = 0.15
MANUAL_REVIEW_T = 0.35
MAX_REASONS = 5


def distinct_decisions(log: DataFrame, columns: list[str]) -> DataFrame:
    """Decision rows without exact repeats, keeping ``columns`` (which must
    include ``request_id`` and ``model_key``)."""
    cols = list(dict.fromkeys(["request_id", "model_key", *columns]))
    return log.select(*cols).distinct()


def valid_scores(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct decisions whose ``pd_score`` is a finite probability in [0, 1]."""
    cols = list(dict.fromkeys(["SK_ID_CURR", "pd_score", *(columns or [])]))
    return distinct_decisions(log, cols).where(is_probability(F.col("pd_score")))


def scored_rows(log: DataFrame, applications: DataFrame, *, model_keys: list[str] | None = None,
                extra_columns: list[str] | None = None, log_columns: list[str] | None = None) -> DataFrame:
    """Scored rows for evaluation: ``model_key, request_id, SK_ID_CURR, p, y``.

    Valid served scores, inner-joined on ``SK_ID_CURR`` to the labelled
    applications for ``y = TARGET``.  ``extra_columns`` are carried from the
    applications (group columns for fairness reports), ``log_columns`` from
    the log (such as the time of the decision).  The model filter is
    applied before de-duplication, and Catalyst pushes it into the scan.
    """
    src = log if model_keys is None else log.where(F.col("model_key").isin(*model_keys))
    logged = list(log_columns or [])
    dec = valid_scores(src, logged)
    extra = list(extra_columns or [])
    apps = applications.select("SK_ID_CURR", F.col("TARGET").cast("int").alias("y"), *extra)
    return (dec.join(apps, on="SK_ID_CURR", how="inner")
            .where(F.col("y").isNotNull())
            .select("model_key", "request_id", "SK_ID_CURR", F.col("pd_score").alias("p"), "y", *extra, *logged))


def decision_tier_expr(p, approve: float = AUTO_APPROVE_T, review: float = MANUAL_REVIEW_T):
    """AUTO_APPROVE if p < approve, MANUAL_REVIEW if p < review, else AUTO_DECLINE
    (which also takes NULL, NaN and infinite scores)."""
    p = F.col(p) if isinstance(p, str) else p
    finite = p.isNotNull() & ~F.isnan(p) & (F.abs(p) < float("inf"))
    return (F.when(finite & (p < approve), F.lit(TIERS[0]))
            .when(finite & (p < review), F.lit(TIERS[1]))
            .otherwise(F.lit(TIERS[2])))


def rederive_tiers(log: DataFrame, approve: float = AUTO_APPROVE_T,
                   review: float = MANUAL_REVIEW_T) -> DataFrame:
    """Recompute each served decision's tier and compare with the served one."""
    d = distinct_decisions(log, ["pd_score", "decision_tier"])
    tier = decision_tier_expr("pd_score", approve, review)
    return d.select("request_id", "model_key", "pd_score", tier.alias("tier"),
                    F.col("decision_tier").alias("served_tier"),
                    F.coalesce(F.col("decision_tier") == tier, F.lit(False)).alias("matches"))


def expected_loss(log: DataFrame, applications: DataFrame, lgd: float = 0.45) -> DataFrame:
    """EL = PD x LGD x EAD per served decision, EAD = the applicant's credit amount."""
    d = valid_scores(log)
    apps = applications.select("SK_ID_CURR", F.col("AMT_CREDIT").cast("double").alias("ead"))
    return (d.join(apps, on="SK_ID_CURR", how="inner")
            .select("request_id", "model_key", "pd_score", "ead",
                    (F.col("pd_score") * F.lit(float(lgd)) * F.col("ead")).alias("expected_loss")))


def ensemble_pd(log: DataFrame) -> DataFrame:
    """Unweighted mean of the valid scores served for a request, one per model."""
    d = valid_scores(log)
    return d.groupBy("request_id").agg(
        F.min("SK_ID_CURR").alias("SK_ID_CURR"),
        F.countDistinct("model_key").cast("int").alias("n_models"),
        F.avg("pd_score").alias("pd_ensemble"))


def violations_expr(pd_col: str = "pd_score", tier_col: str = "decision_tier",
                    reasons_col: str = "reason_codes", max_reasons: int = MAX_REASONS):
    """Response-contract violations, in a fixed order, as an array (empty when valid)."""
    p, t, r = F.col(pd_col), F.col(tier_col), F.col(reasons_col)
    nonfinite = p.isNotNull() & (F.isnan(p) | (F.abs(p) == float("inf")))
    finite = p.isNotNull() & ~nonfinite
    checks = [
        F.when(p.isNull() | t.isNull() | r.isNull(), F.lit("missing_field")),
        F.when(nonfinite, F.lit("pd_not_finite")),
        F.when(finite & ((p < 0.0) | (p > 1.0)), F.lit("pd_out_of_range")),
        F.when(r.isNotNull() & (F.size(r) > max_reasons), F.lit("too_many_reasons")),
        F.when(t.isNotNull() & ~t.isin(*TIERS), F.lit("unknown_tier")),
    ]
    return F.array_compact(F.array(*checks))


def validate_decisions(log: DataFrame) -> DataFrame:
    """Every decision row with its violations and an ``is_valid`` flag."""
    v = violations_expr()
    return log.select("request_id", "model_key", "pd_score", "decision_tier", v.alias("violations")) \
        .withColumn("is_valid", F.size("violations") == 0)


def reason_code_frequency(log: DataFrame) -> DataFrame:
    """How many distinct requests of each model carried each reason code."""
    d = distinct_decisions(log, ["reason_codes"])
    # After de-duplication (model_key, request_id) is unique and array_distinct
    # removes repeats inside a list, so plain counts are distinct-request counts.
    per_model = d.groupBy("model_key").agg(F.count("*").alias("_requests"))
    codes = (d.select("model_key", F.explode(F.array_distinct("reason_codes")).alias("reason_code"))
             .where(F.col("reason_code").isNotNull())
             .groupBy("model_key", "reason_code").agg(F.count("*").alias("decisions")))
    return (codes.join(F.broadcast(per_model), on="model_key")
            .select("model_key", "reason_code", "decisions",
                    (F.col("decisions") / F.col("_requests")).alias("share")))

