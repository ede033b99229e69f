"""Cases that once gave wrong results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from creditspark.operators import decision_log as dl
from creditspark.operators import splits as SP
from creditspark.plans import portfolio
from creditspark.sources.requests import parse_request_body
from creditspark.sources.tables import scan_csv, scan_optional_columns


def test_replaced_files_give_new_results(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/decision_log.parquet").orderBy("request_id", "model_key")
    spark.read.parquet(f"{sf001}/application_train.parquet").write.parquet(str(tmp_path / "application_train.parquet"))
    counts = []
    for rows in (log, log.limit(60)):
        rows.write.mode("overwrite").parquet(str(tmp_path / "decision_log.parquet"))
        found = portfolio.roc_auc_report(spark, str(tmp_path)).collect()
        counts.append(sum(r["n"] for r in found) if "n" in found[0].asDict() else found)
    assert counts[0] != counts[1]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("score, tier", [(float("-inf"), "AUTO_DECLINE"), (float("inf"), "AUTO_DECLINE"), (None, "AUTO_DECLINE"),
                                         (float("nan"), "AUTO_DECLINE"), (0.1, "AUTO_APPROVE"), (0.2, "MANUAL_REVIEW")])
def test_tier_of_a_score(spark, score, tier):
    assert spark.createDataFrame([(score,)], "p double").select(dl.decision_tier_expr("p")).first()[0] == tier


@pytest.mark.parametrize("body, error", [  # request bodies made up for the test
    ('{"features": {"A": 1, "B": "2.5"}}', None), (' {"features": {}} ', None),
    ('{"features": {"A": 1}} and more', "malformed_json"), ('{"features": {"A": 1}} {"features": {}}', "malformed_json"),
    ('{"features": {"A": 1}', "malformed_json"), ("[1]", "malformed_json"), (None, "malformed_json"), ("", "malformed_json"),
    ('{"features": "{\\"A\\": 1}"}', "missing_features"), ('{"features": [1]}', "missing_features"), ("{}", "missing_features"),
    ('{"features": null}', "missing_features"), ('{"features": {"A": "n/a"}}', "invalid_value")])
def test_request_bodies(spark, body, error):
    features, found = parse_request_body(F.col("body"))
    row = spark.createDataFrame([(body,)], "body string").select(features.alias("f"), found.alias("e")).first()
    assert row["e"] == error and (row["f"] is None) == (error is not None)


def test_months_do_not_follow_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    late = spark.createDataFrame([(dt.datetime(2025, 1, 1, 3, tzinfo=dt.timezone.utc),)], "t timestamp")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert late.select(portfolio.utc_month("t")).first()[0] == "2025-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_quotas_stay_exact_at_a_billion_rows(spark):
    counts = {0: 919_999_937, 1: 80_000_063}

    class Counted:  # stands for a table of a billion rows: only its class counts are asked for
        def groupBy(self, label):
            return self

        def agg(self, *_):
            return spark.createDataFrame(list(counts.items()), "TARGET int, _cnt long")

    target = 200_000_001
    got = {r["TARGET"]: r["quota"] for r in SP.class_quotas(Counted(), target).collect()}
    exact = {k: target * n // sum(counts.values()) for k, n in counts.items()}
    assert sum(got.values()) == target and all(0 <= got[k] - exact[k] <= 1 for k in counts)


def test_rows_without_times_are_kept(spark):
    rows = spark.createDataFrame([(i, i % 2, None) for i in range(20)], f"SK_ID_CURR long, TARGET int, {SP.TIME_COLUMN} long")
    assert SP.oot_flags(rows).where("not is_oot").count() == 20
    assert SP.modeling_splits(rows).count() == 20


def test_csv_numbers_with_missing_tokens_are_numeric(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,amount,name\n1,2.5,x\n2,NA,NA\n3,4,5\n")
    got = scan_csv(spark, str(tmp_path / "a.csv"))
    assert dict(got.dtypes) == {"id": "bigint", "amount": "double", "name": "string"}
    assert [tuple(r) for r in got.orderBy("id").collect()] == [(1, 2.5, "x"), (2, None, None), (3, 4.0, "5")]


def test_unreadable_tables_are_not_absent_ones(spark, tmp_path):
    assert scan_optional_columns(spark, str(tmp_path / "none.parquet"), "id", ["a"]).count() == 0
    (tmp_path / "broken.parquet").write_text("not a table")
    with pytest.raises(Exception):
        scan_optional_columns(spark, str(tmp_path / "broken.parquet"), "id", ["a"]).count()


def test_age_changes_no_score(spark, sf001, tmp_path):
    from creditspark.plans.training import train_and_score
    names = [f for f in os.listdir(sf001) if f.startswith(("bureau", "previous", "pos_", "installments", "credit_card", "application"))]
    for name in names:
        table = spark.read.parquet(f"{sf001}/{name}")
        if "DAYS_BIRTH" in table.columns:
            table = table.withColumn("DAYS_BIRTH", (F.col("DAYS_BIRTH") - F.pmod(F.xxhash64("SK_ID_CURR"), F.lit(5000))).cast("long"))
        table.write.parquet(str(tmp_path / name))
    scores = [{r["SK_ID_CURR"]: r["pd"] for r in train_and_score(spark, d, "baseline").collect()} for d in (sf001, str(tmp_path))]
    assert scores[0] == scores[1]
