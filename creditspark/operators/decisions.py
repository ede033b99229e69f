"""Credit decisions for applicants: PD from a bundle, tier, reason codes, contract check.

One projection chain per row -- align features, score, tier, attribute,
label -- with no shuffle, so it runs the same on a table or a micro-batch.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditspark.operators.decision_log import (AUTO_APPROVE_T, MANUAL_REVIEW_T, decision_tier_expr,
                                                violations_expr)
from creditspark.operators.explain import LinearTerms, attribute, attribute_linear, reason_codes_expr
from creditspark.sources.bundle import Bundle

KEY = "SK_ID_CURR"


def align_map_to_columns(df: DataFrame, map_col: str, columns: list[str], keep: list[str]) -> DataFrame:
    """Turn a feature map into the fitted input columns: absent names are
    missing, extra names are ignored."""
    return df.select(*keep, *[F.try_element_at(F.col(map_col), F.lit(c)).alias(c) for c in columns])


def decide(df: DataFrame, bundle: Bundle, key: str = KEY, keep: list[str] | None = None,
           approve: float | None = None, review: float | None = None) -> DataFrame:
    """``keep..., pd_score, decision_tier, reason_codes`` for each input row.

    A non-finite PD is reported as 0.0.  Tiers use the standard 0.15 / 0.35
    thresholds unless given.
    """
    keep = list(dict.fromkeys([key, *(keep or [])]))
    approve = AUTO_APPROVE_T if approve is None else approve
    review = MANUAL_REVIEW_T if review is None else review
    pre = bundle.model.preprocessor
    x = pre.transform(df, keep=keep, vector=True, array_col="x")
    probs = []
    for i, m in enumerate(bundle.model.members):
        x = (m.setProbabilityCol(f"_prob{i}").setRawPredictionCol(f"_raw{i}").setPredictionCol(f"_pred{i}")
             .transform(x))
        probs.append(vector_to_array(F.col(f"_prob{i}"))[1])
    pd_raw = probs[0] if len(probs) == 1 else sum(probs[1:], probs[0]) / float(len(probs))
    finite = pd_raw.isNotNull() & ~F.isnan(pd_raw) & (F.abs(pd_raw) != float("inf"))
    scored = x.select(*keep, "x", F.when(finite, pd_raw).otherwise(F.lit(0.0)).alias("pd_score"))
    names = F.array(*[F.lit(n) for n in pre.feature_names])
    if bundle.explainer is not None:
        explain = attribute_linear if isinstance(bundle.explainer, LinearTerms) else attribute
        att = explain(scored, bundle.explainer, "x", keep=[*keep, "pd_score"])
        codes = reason_codes_expr(names, F.col("attributions"), bundle.reason_mapper)
    else:
        att = scored.withColumn("attributions", F.lit(None).cast("array<double>"))
        codes = F.array().cast("array<string>")
    return att.select(*keep, "pd_score", decision_tier_expr("pd_score", approve, review).alias("decision_tier"),
                      codes.alias("reason_codes"))


def check_responses(decisions: DataFrame) -> DataFrame:
    """Add ``violations`` and ``is_valid`` per the response contract."""
    return decisions.withColumn("violations", violations_expr()) \
        .withColumn("is_valid", F.size("violations") == 0)
