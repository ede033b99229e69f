"""Feature building edges: sentinel days, unpaid instalments, missing history, absent tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from creditspark.operators import features as FE
from creditspark.sources.tables import scan_csv, scan_optional_columns


def test_sentinel_and_ratios(spark):
    df = spark.createDataFrame([(1, -10950, 365243, 100.0, 0.0, 10.0, None, 2.0),
                                (2, -7300, -730, 200.0, 50.0, 20.0, 150.0, 0.0)],
                               "SK_ID_CURR long, DAYS_BIRTH long, DAYS_EMPLOYED long, AMT_CREDIT double, "
                               "AMT_INCOME_TOTAL double, AMT_ANNUITY double, AMT_GOODS_PRICE double, "
                               "CNT_FAM_MEMBERS double")
    r = {x["SK_ID_CURR"]: x for x in FE.add_business_features(df).collect()}
    assert r[1]["DAYS_EMPLOYED"] is None and r[1]["EMPLOYED_YEARS"] is None and r[1]["EMPLOYED_TO_AGE_RATIO"] is None
    assert r[1]["CREDIT_TO_INCOME_RATIO"] is None and r[1]["CREDIT_TO_GOODS_RATIO"] is None
    assert r[1]["AGE_YEARS"] == pytest.approx(30.0)
    assert r[2]["EMPLOYED_TO_AGE_RATIO"] == pytest.approx(0.1) and r[2]["INCOME_PER_FAMILY_MEMBER"] is None


def test_missing_inputs_skip_features(spark):
    df = spark.createDataFrame([(1, 100.0)], "SK_ID_CURR long, AMT_CREDIT double")
    assert FE.add_business_features(df).columns == ["SK_ID_CURR", "AMT_CREDIT"]


def test_unpaid_instalment_keeps_row(spark):
    df = spark.createDataFrame([(1, 1, 1.0, -30.0, None, 100.0, None), (1, 1, 2.0, -60.0, -50.0, 0.0, 10.0)],
                               "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_NUMBER double, DAYS_INSTALMENT double, "
                               "DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")
    rows = FE.add_installment_behavior(df).orderBy("NUM_INSTALMENT_NUMBER").collect()
    assert rows[0]["INST_DAYS_PAST_DUE"] is None and rows[0]["INST_PAYMENT_RATIO"] is None
    assert rows[1]["INST_DAYS_PAST_DUE"] == 10.0 and rows[1]["INST_DAYS_EARLY"] == 0.0
    assert rows[1]["INST_PAYMENT_RATIO"] is None and rows[1]["INST_PAYMENT_GAP"] == 10.0
    agg = FE.history_features("installments_payments", df).first()
    assert agg["inst_record_count"] == 2 and agg["inst_INST_DAYS_PAST_DUE_mean"] == 10.0


def test_no_history_gives_null_count_and_empty_table_adds_nothing(spark):
    base = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR long")
    bureau = spark.createDataFrame([(1, -100.0), (None, -5.0)], "SK_ID_CURR long, DAYS_CREDIT double")
    empty = spark.createDataFrame([], "SK_ID_CURR long, MONTHS_BALANCE double")
    out = FE.auxiliary_features(base, {"bureau": bureau, "pos_cash_balance": empty})
    assert not any(c.startswith("pos_") for c in out.columns)
    r = {x["SK_ID_CURR"]: x for x in out.collect()}
    assert r[1]["bureau_record_count"] == 1 and r[2]["bureau_record_count"] is None


def test_modeling_frame_width(spark, sf001):
    from creditspark.plans import applicants
    frame = applicants.modeling_frame(spark, sf001)
    assert len(frame.columns) == 25 + 8 + 134 + 1
    assert frame.count() == frame.select("SK_ID_CURR").distinct().count()


def test_csv_scan_tokens_and_optional_columns(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "apps.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("SK_ID_CURR,CODE_GENDER,AMT_CREDIT\n1,XNA,10.5\n2,NA,\n3,F,NaN\n")
    df = scan_csv(spark, path)
    rows = {r["SK_ID_CURR"]: r for r in df.collect()}
    assert rows[1]["CODE_GENDER"] == "XNA" and rows[2]["CODE_GENDER"] is None
    assert rows[2]["AMT_CREDIT"] is None and rows[3]["AMT_CREDIT"] is None
    opt = scan_optional_columns(spark, df, "SK_ID_CURR", ["AMT_CREDIT", "MISSING", "AMT_CREDIT"])
    assert opt.columns == ["SK_ID_CURR", "AMT_CREDIT"]
    assert scan_optional_columns(spark, os.path.join(folder, "absent.parquet"), "SK_ID_CURR", ["X"]).count() == 0
    assert scan_optional_columns(spark, df, "SK_ID_CURR", ["MISSING"]).columns == ["SK_ID_CURR"]
