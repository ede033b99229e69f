"""Feature name -> business reason labelling.

Reason texts (in rule order) and the keyword rules used to label a model
feature; these must read exactly as below because they are shown to
applicants and credit officers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FALLBACK_REASON = "Applicant Financial/Demographic Profile"
BASE_RISK_PROFILE = "Base risk profile"
INCREASED = " (INCREASED RISK)"
DECREASED = " (DECREASED RISK)"

# Keyword rules, first match wins on the lower-cased feature name:
# (keywords, reason text).
KEYWORD_RULES: list[tuple[tuple[str, ...], str]] = [
    (("ext_source",), "External Credit Bureau Score"),
    (("employed",), "Employment History Length"),
    (("annuity",), "Debt Burden (Annuity)"),
    (("days_birth", "age"), "Applicant Age Profile"),
    (("credit",), "Total Credit Amount Requested"),
    (("goods",), "Asset Value to Loan Ratio"),
    (("payment", "dpd"), "Historical Payment Behavior"),
]

# Default ordered mapper: lower-case feature key -> reason text.
DEFAULT_REASON_MAPPER: dict[str, str] = {
    "ext_source_1": "External Credit Bureau Score",
    "ext_source_2": "External Credit Bureau Score",
    "ext_source_3": "External Credit Bureau Score",
    "days_employed": "Employment History Length",
    "amt_annuity": "Debt Burden (Annuity)",
    "days_birth": "Applicant Age Profile",
    "amt_credit": "Total Credit Amount Requested",
    "amt_goods_price": "Asset Value to Loan Ratio",
}


def reason_by_keyword(feature: Column, rules=None, fallback: str = FALLBACK_REASON) -> Column:
    """First keyword rule contained in the lower-cased name, else the fallback."""
    rules = KEYWORD_RULES if rules is None else rules
    name = F.lower(feature)
    expr = None
    for keywords, reason in rules:
        cond = None
        for k in keywords:
            c = name.contains(k.lower())
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(fallback)) if expr is not None else F.lit(fallback)


def reason_by_mapper(feature: Column, mapper: dict[str, str] | None = None,
                     fallback: str = FALLBACK_REASON) -> Column:
    """Exact key first; else the first key (in mapper order) contained in the
    name ignoring case; else the fallback."""
    mapper = DEFAULT_REASON_MAPPER if mapper is None else mapper
    if not mapper:
        return F.lit(fallback)
    exact = F.create_map(*[x for k, v in mapper.items() for x in (F.lit(k), F.lit(v))])
    name = F.lower(feature)
    contained = None
    for k, v in mapper.items():
        cond = name.contains(k.lower())
        contained = F.when(cond, F.lit(v)) if contained is None else contained.when(cond, F.lit(v))
    return F.coalesce(F.try_element_at(exact, feature), contained, F.lit(fallback))


def direction_suffix(value: Column) -> Column:
    return F.when(value > 0, F.lit(INCREASED)).otherwise(F.lit(DECREASED))
