"""Jobs for preprocessing fits and explanations of a fixed one-tree model.

The one-tree model scores ``x0 = EXT_SOURCE_2`` and ``x1 =
CREDIT_TO_INCOME_RATIO`` (missing values filled with medians fitted on the
labelled applications); its leaves are log-odds.  It exercises scoring,
attribution and reason codes end to end on the unlabelled applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.operators import explain as EX
from creditspark.operators import features as FE
from creditspark.operators import preprocess as PP
from creditspark.session import scratch_path
from creditspark.sources.sinks import write_json_records
from creditspark.sources.tables import read_table

TREE_FEATURES = ["EXT_SOURCE_2", "CREDIT_TO_INCOME_RATIO"]
CATEGORICAL = ["NAME_CONTRACT_TYPE", "FLAG_OWN_CAR", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
               "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "ORGANIZATION_TYPE"]
DISCLAIMER = ("These reason codes explain the model's risk score for this application; "
              "they are not by themselves a credit decision.")


def _train(spark, data_dir):
    return FE.add_business_features(read_table(spark, data_dir, "application_train"))


def _test(spark, data_dir):
    return FE.add_business_features(read_table(spark, data_dir, "application_test"))


def impute_median_job(spark, data_dir):
    train = _train(spark, data_dir)
    num, _ = PP.feature_columns(train)
    return PP.fit_medians(train, num)


def impute_mode_job(spark, data_dir):
    train = _train(spark, data_dir)
    _, cat = PP.feature_columns(train)
    return PP.fit_modes(train, cat)


def one_hot_encode_job(spark, data_dir):
    train = _train(spark, data_dir)
    _, cat = PP.feature_columns(train)
    modes = PP.fit_modes(train, cat)
    cats = PP.fit_categories(train, cat, modes)
    return PP.one_hot_rows(_test(spark, data_dir), cat, modes, cats)


def feature_matrix_job(spark, data_dir):
    train = _train(spark, data_dir)
    pre = PP.fit_preprocessor(train)
    names = F.array(*[F.lit(n) for n in pre.feature_names])
    return pre.transform(train, keep=["SK_ID_CURR"], vector=False, array_col="features") \
        .select("SK_ID_CURR", names.alias("feature_names"), "features")


def tree_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled applicants with the one-tree model's two inputs, medians filled."""
    med = PP.fit_medians(_train(spark, data_dir), TREE_FEATURES)
    fills = med.groupBy().pivot("column_name", TREE_FEATURES).agg(F.first("fill_value"))
    test = _test(spark, data_dir).select("SK_ID_CURR", *TREE_FEATURES)
    # The fills are one row: broadcast cross join.
    x = test.crossJoin(F.broadcast(fills.select(*[F.col(c).alias(f"_m{i}") for i, c in enumerate(TREE_FEATURES)])))
    return x.select("SK_ID_CURR", *[F.coalesce(F.col(c), F.col(f"_m{i}")).alias(f"x{i}")
                                    for i, c in enumerate(TREE_FEATURES)])


def predict_pd_job(spark, data_dir):
    x = tree_inputs(spark, data_dir)
    margin = EX.fixed_tree_margin(F.col("x0"), F.col("x1"))
    return x.select("SK_ID_CURR", margin.alias("margin"),
                    (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("pd_score"))


def explained(inputs: DataFrame) -> DataFrame:
    """Attributions of :func:`tree_inputs` rows: an array in the order of TREE_FEATURES, with margin, base value and PD."""
    att = EX.attribute(inputs.select("SK_ID_CURR", F.array("x0", "x1").alias("x")), EX.fixed_tree(), "x", keep=["SK_ID_CURR"])
    return att.withColumn("pd_score", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))


def attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions of every unlabelled applicant."""
    return explained(tree_inputs(spark, data_dir))


def tree_attributions_job(spark, data_dir):
    att = attributions(spark, data_dir)
    return EX.long_attributions(att, TREE_FEATURES, keep=["SK_ID_CURR", "base_value"]) \
        .select("SK_ID_CURR", "feature", "attribution", "base_value")


def global_attribution_job(spark, data_dir, top_n: int = 30):
    long = EX.long_attributions(attributions(spark, data_dir), TREE_FEATURES)
    return EX.global_attribution(long, top_n)


def _names():
    return F.array(*[F.lit(n) for n in TREE_FEATURES])


def reason_codes_job(spark, data_dir):
    att = attributions(spark, data_dir)
    return att.select("SK_ID_CURR", EX.reason_codes_expr(_names(), F.col("attributions")).alias("reason_codes"))


def riskiest_explanation_job(spark, data_dir):
    """The highest-PD unlabelled applicant (smallest id among ties) with keyword reason codes.

    Scores alone choose the applicant, so only that one is explained.
    """
    x = tree_inputs(spark, data_dir)
    riskiest = x.orderBy(EX.fixed_tree_margin(F.col("x0"), F.col("x1")).desc(), F.col("SK_ID_CURR").asc()).limit(1)
    return explained(riskiest).select("SK_ID_CURR", F.col("pd_score").alias("predicted_default_pd"),
                                      EX.keyword_codes_expr(_names(), F.col("attributions")).alias("reason_codes"))


def explanation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    att = attributions(spark, data_dir)
    return att.select("SK_ID_CURR", F.col("pd_score").alias("predicted_default_pd"),
                      EX.reason_codes_expr(_names(), F.col("attributions")).alias("reason_codes"),
                      F.lit(DISCLAIMER).alias("xai_disclaimer"))


def export_explanations_json_job(spark, data_dir, output_dir: str | None = None):
    """Write one JSON record per unlabelled applicant and return the records read back."""
    out = output_dir or scratch_path(spark, "explanations")
    recs = explanation_records(spark, data_dir)
    write_json_records(recs, out)
    return spark.read.schema(recs.schema).json(out)
