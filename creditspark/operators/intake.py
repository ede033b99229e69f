"""Dashboard intake forms (human units) to model feature values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Gender labels the dashboard offers and their model codes; anything else codes as 1.0.
GENDER_CODES = {"Female": 0.0, "Male": 1.0, "Other": 2.0}
YES = "Yes"


def normalize_intake(forms: DataFrame) -> DataFrame:
    """Years to negative day offsets, labels to codes, amounts and scores copied.

    Matching is exact: other spellings, cases or languages take the default
    code.  Income is not part of the request.
    """
    g = F.col("gender")
    gender = F.coalesce(F.create_map(*[x for k, v in GENDER_CODES.items() for x in (F.lit(k), F.lit(v))])[g],
                        F.lit(1.0))

    def flag(c):
        return F.when(F.col(c) == YES, F.lit(1.0)).otherwise(F.lit(0.0))

    return forms.select(
        "form_id",
        F.col("ext_source_1").cast("double").alias("EXT_SOURCE_1"),
        F.col("ext_source_2").cast("double").alias("EXT_SOURCE_2"),
        F.col("ext_source_3").cast("double").alias("EXT_SOURCE_3"),
        (F.lit(-365.0) * F.col("years_employed")).alias("DAYS_EMPLOYED"),
        F.col("amt_annuity").cast("double").alias("AMT_ANNUITY"),
        (F.lit(-365.0) * F.col("age_years")).alias("DAYS_BIRTH"),
        F.col("amt_credit").cast("double").alias("AMT_CREDIT"),
        F.col("amt_goods_price").cast("double").alias("AMT_GOODS_PRICE"),
        gender.alias("CODE_GENDER"), flag("owns_car").alias("FLAG_OWN_CAR"),
        flag("owns_realty").alias("FLAG_OWN_REALTY"))
