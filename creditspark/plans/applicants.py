"""Jobs over the application and history tables: features, profile and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creditspark.operators import features as FE
from creditspark.operators import splits as SP
from creditspark.operators.point_in_time import DatedHistory, features_as_of
from creditspark.operators.preprocess import PROTECTED
from creditspark.operators.proxies import proxy_associations
from creditspark.operators.serving_skew import serving_skew
from creditspark.session import materialize
from creditspark.sources.tables import read_table

BUSINESS_OUTPUT = ["SK_ID_CURR", "DAYS_EMPLOYED", *FE.BUSINESS_FEATURES]


def _train(spark, data_dir):
    return read_table(spark, data_dir, "application_train")


def _test(spark, data_dir):
    return read_table(spark, data_dir, "application_test")


def histories(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in FE.HISTORY_TABLES}


def modeling_frame(spark: SparkSession, data_dir: str, include_auxiliary: bool = True) -> DataFrame:
    """Both application tables with business features and history aggregates."""
    return FE.modeling_frame(_train(spark, data_dir), _test(spark, data_dir),
                             histories(spark, data_dir) if include_auxiliary else None)


def build_modeling_frame_job(spark, data_dir):
    return modeling_frame(spark, data_dir)


def business_features_job(spark, data_dir):
    both = FE.union_train_test(_train(spark, data_dir), _test(spark, data_dir))
    out = FE.add_business_features(both)
    return out.select(*[c for c in BUSINESS_OUTPUT if c in out.columns])


def installment_behavior_job(spark, data_dir):
    inst = FE.add_installment_behavior(read_table(spark, data_dir, "installments_payments"))
    return inst.select("SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "INST_DAYS_PAST_DUE",
                       "INST_DAYS_EARLY", "INST_PAYMENT_GAP", "INST_PAYMENT_RATIO")


def _history_job(table):
    def job(spark, data_dir):
        return FE.history_features(table, read_table(spark, data_dir, table))
    job.__name__ = f"{table}_features_job"
    job.__doc__ = f"Per-applicant mean / max / min and row count of {table}."
    return job


bureau_features_job = _history_job("bureau")
previous_application_features_job = _history_job("previous_application")
pos_cash_features_job = _history_job("pos_cash_balance")
installment_features_job = _history_job("installments_payments")
credit_card_features_job = _history_job("credit_card_balance")


def point_in_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of every current and earlier application's applicant before it was decided."""
    previous = read_table(spark, data_dir, "previous_application")
    current = _train(spark, data_dir).select("SK_ID_CURR").union(_test(spark, data_dir).select("SK_ID_CURR"))
    decisions = (current.select("SK_ID_CURR", F.lit(None).cast("long").alias("SK_ID_PREV"), F.lit(0.0).alias("decided_on"))
                 .union(previous.select("SK_ID_CURR", "SK_ID_PREV", F.col("DAYS_DECISION").cast("double"))))
    payments = FE.add_installment_behavior(read_table(spark, data_dir, "installments_payments"))
    return features_as_of(decisions, "decided_on", [
        DatedHistory(read_table(spark, data_dir, "bureau"), "bureau", "DAYS_CREDIT",
                     {"DAYS_CREDIT": ("max",), "AMT_CREDIT_SUM": ("mean", "max")}),
        DatedHistory(previous, "prev", "DAYS_DECISION", {"AMT_APPLICATION": ("mean", "max")}),
        DatedHistory(payments, "inst", "DAYS_ENTRY_PAYMENT", {"INST_DAYS_PAST_DUE": ("mean", "max"), "INST_PAYMENT_RATIO": ("mean",)}),
    ]).drop("decided_on")


def serving_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features whose values in scoring requests differ from those computed in batch for the same applicants."""
    test = _test(spark, data_dir)
    frame = FE.add_business_features(test).join(FE.auxiliary_features(test, histories(spark, data_dir)), "SK_ID_CURR", "left")
    features = [c for c in frame.columns if c not in ("SK_ID_CURR", *PROTECTED)]
    return serving_skew(read_table(spark, data_dir, "decision_requests"), frame, features)


def protected_proxy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each numeric feature of the labelled applicants gives away a protected attribute."""
    train = _train(spark, data_dir)
    frame = FE.add_business_features(train).join(
        FE.auxiliary_features(train, histories(spark, data_dir)), "SK_ID_CURR", "left")
    left_out = {"SK_ID_CURR", "TARGET", "DAYS_BIRTH", "AGE_YEARS"}
    numeric = [f.name for f in frame.schema if isinstance(f.dataType, NumericType) and f.name not in left_out]
    return proxy_associations(frame, numeric, ["CODE_GENDER", "NAME_FAMILY_STATUS", "FLAG_OWN_REALTY"], ["DAYS_BIRTH"])


def union_train_test_job(spark, data_dir):
    return FE.union_train_test(_train(spark, data_dir), _test(spark, data_dir))


def dataset_profile_job(spark, data_dir):
    train, test = FE.split_by_origin(modeling_frame(spark, data_dir))
    return FE.dataset_profile(train, test)


def balanced_class_weights_job(spark, data_dir):
    return FE.balanced_class_weights(_train(spark, data_dir))


def oot_split_job(spark, data_dir):
    return SP.oot_flags(_train(spark, data_dir).select("SK_ID_CURR", SP.TIME_COLUMN)).select("SK_ID_CURR", "is_oot")


def split_summary_job(spark, data_dir):
    flags = SP.oot_flags(_train(spark, data_dir).select("SK_ID_CURR", "TARGET", SP.TIME_COLUMN))
    return SP.split_summary(flags)


def stratified_holdout_job(spark, data_dir, fraction: float = SP.VALID_FRACTION, seed: int = SP.SEED):
    df = _train(spark, data_dir).select("SK_ID_CURR", F.col("TARGET").cast("int").alias("TARGET"))
    return SP.stratified_holdout(df, fraction, seed=seed)


def uniform_row_cap_job(spark, data_dir, cap: int = 50_000, seed: int = SP.SEED):
    return SP.uniform_row_cap(_train(spark, data_dir).select("SK_ID_CURR", "TARGET"), cap, seed)


def stratified_row_cap_job(spark, data_dir, cap: int = 120_000, seed: int = SP.SEED):
    return SP.stratified_row_cap(_train(spark, data_dir).select("SK_ID_CURR", "TARGET"), cap, seed=seed)


def stratified_folds_job(spark, data_dir, requested: int = 5, seed: int = SP.SEED):
    return SP.stratified_folds(_train(spark, data_dir).select("SK_ID_CURR", "TARGET"), requested, seed=seed)


def modeling_splits(spark: SparkSession, data_dir: str, seed: int = SP.SEED, row_cap: int = 0) -> DataFrame:
    """train / valid / oot per labelled applicant, materialised for the training jobs.

    The split depends only on the id, label and time stand-in, which the
    labelled part of the modelling frame copies unchanged from
    ``application_train``; reading them there keeps the history joins out of
    this plan.
    """
    labelled = _train(spark, data_dir).select("SK_ID_CURR", "TARGET", SP.TIME_COLUMN)
    return materialize(SP.modeling_splits(labelled, seed=seed, row_cap=row_cap))


def build_modeling_splits_job(spark, data_dir):
    return modeling_splits(spark, data_dir)


# ------------------------------------------------------------ drift and intake

def _drift_input(df: DataFrame) -> DataFrame:
    from creditspark.functions.arith import EMPLOYMENT_SENTINEL
    if "DAYS_EMPLOYED" in df.columns:
        df = df.withColumn("DAYS_EMPLOYED", F.when(F.col("DAYS_EMPLOYED") != EMPLOYMENT_SENTINEL,
                                                   F.col("DAYS_EMPLOYED")))
    return df


def drift_bins_job(spark, data_dir):
    """Drift bin edges of each numeric application column, fixed on the labelled table."""
    from creditspark.operators import monitoring as MO
    ref = MO.to_long(_drift_input(_train(spark, data_dir)), MO.DRIFT_COLUMNS)
    return MO.drift_edges(ref, ["feature"])


def drift_report_job(spark, data_dir):
    """PSI of every numeric application column, labelled (reference) against unlabelled."""
    from creditspark.operators import monitoring as MO
    return MO.drift_report(_drift_input(_train(spark, data_dir)), _drift_input(_test(spark, data_dir)))


def normalize_intake_job(spark, data_dir):
    from creditspark.operators.intake import normalize_intake
    return normalize_intake(read_table(spark, data_dir, "intake_forms"))


def parse_decision_requests_job(spark, data_dir):
    from creditspark.sources.requests import parse_requests
    return parse_requests(read_table(spark, data_dir, "decision_requests"))


def frame_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling frame's feature column names (id, label and origin flag excluded)."""
    frame = modeling_frame(spark, data_dir)
    names = [c for c in frame.columns if c not in ("SK_ID_CURR", "TARGET", FE.ORIGIN_FLAG)]
    return spark.createDataFrame([(n,) for n in names], "feature string")


def reason_by_keyword_job(spark, data_dir):
    from creditspark.functions.reasons import reason_by_keyword
    names = frame_feature_names(spark, data_dir)
    return names.select("feature", reason_by_keyword(F.col("feature")).alias("reason"))


def reason_by_mapper_job(spark, data_dir):
    from creditspark.functions.reasons import reason_by_mapper
    names = frame_feature_names(spark, data_dir)
    return names.select("feature", reason_by_mapper(F.col("feature")).alias("reason"))
