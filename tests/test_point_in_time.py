"""History features as of each decision, on rows worked out by hand."""

from pyspark.sql import functions as F

from creditspark.operators import point_in_time
from creditspark.operators.point_in_time import DatedHistory, features_as_of

DECISIONS = [(1, "now", 0.0), (1, "early", -10.0), (1, "early too", -10.0), (2, "now", 0.0), (None, "no applicant", 0.0), (1, "no day", None)]
HISTORY = [(1, -20.0, 4.0), (1, -12.0, None), (1, -10.0, 100.0), (1, -10.0, 100.0), (1, 0.0, 7.0), (1, 5.0, 7.0), (1, None, 7.0),
           (None, -20.0, 7.0), (3, -1.0, 7.0)]
WANT = {"now": (4, -10.0, 68.0, 100.0, 4.0), "early": (2, -2.0, 4.0, 4.0, 4.0), "early too": (2, -2.0, 4.0, 4.0, 4.0)}


def features(spark, history):
    decisions = spark.createDataFrame(DECISIONS, "SK_ID_CURR long, name string, day double")
    rows = spark.createDataFrame(history, "SK_ID_CURR long, days double, amount double")
    found = features_as_of(decisions, "day", [DatedHistory(rows, "h", "days", {"days": ("max",), "amount": ("mean", "max", "min")})])
    assert found.columns == ["SK_ID_CURR", "name", "day", "h_record_count", "h_days_max", "h_amount_mean", "h_amount_max", "h_amount_min"]
    return {(r["SK_ID_CURR"], r["name"]): tuple(r)[3:] for r in found.collect()}


def test_only_earlier_days_count(spark):
    found = features(spark, HISTORY)
    assert len(found) == len(DECISIONS)
    assert {name: found[1, name] for name in WANT} == WANT
    assert {found[2, "now"], found[None, "no applicant"], found[1, "no day"]} == {(None,) * 5}


def test_later_history_changes_no_earlier_decision(spark):
    before, after = features(spark, HISTORY), features(spark, HISTORY + [(1, -10.0, 1e9), (1, -9.0, 1e9), (2, 0.0, 1e9)])
    assert {key for key in before if before[key] != after[key]} == {(1, "now")}


def test_no_history_at_all(spark):
    assert set(features(spark, HISTORY[:0] + [(9, -1.0, 1.0)]).values()) == {(None,) * 5}


def test_decisions_meet_no_single_history_rows(spark):
    """One applicant's many rows are summed up by day before they reach a decision."""
    rows = spark.range(20000).select(F.lit(1).cast("long").alias("SK_ID_CURR"), (-(F.col("id") % 50) - 1).cast("double").alias("days"))
    found = features_as_of(rows.select("SK_ID_CURR", "days"), "days", [DatedHistory(rows, "h", "days", {})])
    assert found.agg(F.max("h_record_count"), F.count("*")).first() == (19600, 20000)


def test_more_history_takes_more_tasks_not_larger_ones(spark, monkeypatch, capsys):
    monkeypatch.setattr(point_in_time, "ROWS_PER_PARTITION", 1000)
    rows = spark.range(10000).select("id", F.lit(-1.0).alias("days"))
    found = features_as_of(rows, "days", [DatedHistory(rows, "h", "days", {})], key="id")
    found.explain()
    assert ", 20), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert found.count() == 10000
