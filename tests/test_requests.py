"""Request parsing and intake normalisation on small rows built here."""

from pyspark.sql import functions as F

from creditspark.operators.intake import normalize_intake
from creditspark.sources.requests import parse_requests


def test_request_errors(spark):
    # Made-up request bodies for the test, covering each error class.
    bodies = [
        ("a", '{"features": {"AMT_CREDIT": 1000.5, "EXT_SOURCE_2": "0.25"}, "extra": "Ünïcode"}'),
        ("b", '{"features": {"AMT_CREDIT": "n/a"}}'),
        ("c", '{"features": {"AMT_CREDIT": "0,51"}}'),
        ("d", '{"features": {"AMT_CREDIT": null}}'),
        ("e", '{"features": {"AMT_CREDIT": ""}}'),
        ("f", '{"other": 1}'),
        ("g", '{"features": [1, 2]}'),
        ("h", '{"features": {"AMT_CRED'),
        ("i", '{"features": {}}'),
        ("j", "[1, 2, 3]"),
    ]
    df = spark.createDataFrame([(k, 1, b) for k, b in bodies], "request_id string, SK_ID_CURR long, body string")
    got = {r["request_id"]: (r["error"], r["features"]) for r in parse_requests(df).collect()}
    assert got["a"] == (None, {"AMT_CREDIT": 1000.5, "EXT_SOURCE_2": 0.25})
    for k in "bcde":
        assert got[k] == ("invalid_value", None)
    assert got["f"][0] == "missing_features" and got["g"][0] == "missing_features"
    assert got["h"][0] == "malformed_json" and got["j"][0] == "malformed_json"
    assert got["i"] == (None, {})


def test_intake_codes(spark):
    # Made-up intake forms with free-text variants.
    rows = [(1, 30.0, 2.0, "Female", "Yes", "No"), (2, 40.0, None, " Male ", "yes", "Yes"),
            (3, None, 1.0, "Other", None, None), (4, 50.0, 0.0, None, "Y", "Ja")]
    df = spark.createDataFrame(rows, "form_id long, age_years double, years_employed double, gender string, "
                                     "owns_car string, owns_realty string")
    for c in ["ext_source_1", "ext_source_2", "ext_source_3", "amt_credit", "amt_goods_price", "amt_annuity"]:
        df = df.withColumn(c, F.lit(1.0))
    out = {r["form_id"]: r for r in normalize_intake(df).collect()}
    assert out[1]["CODE_GENDER"] == 0.0 and out[1]["FLAG_OWN_CAR"] == 1.0 and out[1]["DAYS_BIRTH"] == -10950.0
    assert out[2]["CODE_GENDER"] == 1.0 and out[2]["FLAG_OWN_CAR"] == 0.0 and out[2]["DAYS_EMPLOYED"] is None
    assert out[3]["CODE_GENDER"] == 2.0 and out[3]["FLAG_OWN_REALTY"] == 0.0
    assert out[4]["CODE_GENDER"] == 1.0 and out[4]["FLAG_OWN_REALTY"] == 0.0
