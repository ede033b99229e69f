"""Splits and samples: exact sizes, class shares, disjointness and partition independence."""

import math

import pytest
from pyspark.sql import functions as F

from creditspark.operators import splits as SP
from creditspark.sources.tables import read_table


@pytest.fixture(scope="module")
def labelled(spark, sf01):
    return read_table(spark, sf01, "application_train").select("SK_ID_CURR", F.col("TARGET").cast("int").alias("TARGET"),
                                                             "DAYS_ID_PUBLISH")


def ids(df, flag=None):
    d = df.where(F.col(flag)) if flag else df
    return {r[0] for r in d.select("SK_ID_CURR").collect()}


def test_holdout_size_and_quotas(labelled):
    out = SP.stratified_holdout(labelled)
    n = labelled.count()
    counts = {r["TARGET"]: r["count"] for r in labelled.groupBy("TARGET").count().collect()}
    valid = {r["TARGET"]: r["count"] for r in out.where("is_valid").groupBy("TARGET").count().collect()}
    target = math.ceil(0.2 * n)
    assert sum(valid.values()) == target
    for k, c in counts.items():
        assert math.floor(target * c / n) <= valid.get(k, 0) <= math.floor(target * c / n) + 1


def test_holdout_independent_of_partitioning(labelled):
    a = ids(SP.stratified_holdout(labelled), "is_valid")
    b = ids(SP.stratified_holdout(labelled.repartition(11, "DAYS_ID_PUBLISH")), "is_valid")
    assert a == b
    c = ids(SP.stratified_holdout(labelled, seed=7), "is_valid")
    assert a != c


def test_uniform_and_stratified_caps(labelled):
    assert SP.uniform_row_cap(labelled, 100).count() == 100
    assert SP.uniform_row_cap(labelled, 0).count() == labelled.count()
    capped = SP.stratified_row_cap(labelled, 200)
    assert capped.count() == 200
    assert capped.select("SK_ID_CURR").distinct().count() == 200
    assert SP.stratified_row_cap(labelled, 10**9).count() == labelled.count()


def test_folds_balanced(labelled):
    f = SP.stratified_folds(labelled, 5)
    sizes = f.groupBy("TARGET", "fold").count().collect()
    by_class = {}
    for r in sizes:
        by_class.setdefault(r["TARGET"], []).append(r["count"])
    for counts in by_class.values():
        assert max(counts) - min(counts) <= 1
    assert {r["fold"] for r in sizes} == set(range(5))


def test_oot_threshold_and_ties(labelled):
    flags = SP.oot_flags(labelled)
    vals = sorted(r[0] for r in labelled.select("DAYS_ID_PUBLISH").collect() if r[0] is not None)
    m = len(vals)
    pos = 0.85 * (m - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    q = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
    expected = {r[0] for r in labelled.collect() if r[2] is not None and r[2] >= q} if m >= 1000 else set()
    assert ids(flags, "is_oot") == expected


def test_oot_off_below_minimum(spark):
    df = spark.createDataFrame([(i, i % 2, -i) for i in range(999)], "SK_ID_CURR long, TARGET int, DAYS_ID_PUBLISH long")
    assert SP.oot_flags(df).where("is_oot").count() == 0


def test_modeling_splits_disjoint_and_complete(labelled):
    s = SP.modeling_splits(labelled)
    assert s.count() == labelled.count()
    assert s.select("SK_ID_CURR").distinct().count() == labelled.count()
    dev = s.where("split != 'oot'").count()
    assert s.where("split = 'valid'").count() == math.ceil(0.2 * dev)


def test_monitor_columns_keep_present_columns(spark):
    rows = spark.createDataFrame([(1, "F", "valid"), (2, "M", "train")], "SK_ID_CURR long, CODE_GENDER string, split string")
    out = SP.monitor_columns(rows)
    assert out.columns == ["SK_ID_CURR", "CODE_GENDER"] and [r[0] for r in out.collect()] == [1]
