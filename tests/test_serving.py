"""Requests as they arrive: skew against batch features, and the live health table.  All requests are made up for the tests."""

import datetime

from creditspark.operators.serving_skew import serving_skew
from creditspark.streaming.request_health import read_request_health, stream_request_health

UTC = datetime.timezone.utc


def test_skew_by_feature(spark):
    nan = float("nan")
    frame = spark.createDataFrame([(1, 10.0, "Y", 5, nan), (2, None, "N", 6, 1.0)], "SK_ID_CURR long, a double, flag string, n long, x double")
    good = '{"features": {"a": 10.000000001, "n": 7, "flag": 1, "x": 2, "other": 3}}'
    rows = [("r1", 1, good), ("r1", 1, good), ("r2", 2, '{"features": {"a": 1, "n": "6"}}'), ("r3", 1, '{"features": {"a": "junk"}}'),
            ("r4", 9, good), ("r5", 2, '{"features": {}}')]
    requests = spark.createDataFrame(rows, "request_id string, SK_ID_CURR long, body string")
    found = {r[0]: tuple(r)[1:] for r in serving_skew(requests, frame, ["a", "flag", "n", "x", "SK_ID_CURR"]).collect()}
    assert found["a"][:5] == (3, 2, 1, 1, 0) and 0 < found["a"][5] < 1e-8
    assert found["flag"] == (3, 1, 3, 1, 1, None)
    assert found["n"] == (3, 2, 3, 2, 1, 1.0)
    assert found["x"] == (3, 1, 2, 0, 0, None)
    assert found["SK_ID_CURR"] == (3, 0, 3, 0, 0, None)
    assert {tuple(r) for r in serving_skew(requests.limit(0), frame, ["a"]).collect()} == {("a", 0, 0, 0, 0, 0, None)}


def at(hour, minute=0, day=1):
    return datetime.datetime(2026, 1, day, hour, minute, tzinfo=UTC)


def test_health_stays_right_over_late_rows_and_restarts(spark, tmp_path):
    good, source, output = '{"features": {"a": 1}}', tmp_path / "requests", str(tmp_path / "out")
    arrivals = [
        [("r1", "web", at(9), at(9, 1), good), ("r1", "web", at(9), at(9, 1), good), ("r2", "web", at(9, 59), at(10), "{"),
         ("r2", "web", at(9, 59), at(10), '{"other": 1}')],
        [("r3", "app", at(12, day=2), at(12, day=2), good)],
        [("r1", "web", at(9, 30), at(9, 45, day=3), '{"features": {"a": "junk"}}'), ("r1", "web", at(10, 5), at(10, 5), good)],  # late, and a retry
    ]
    health = {}
    for i, rows in enumerate(arrivals):
        table = spark.createDataFrame([(r, 1, c, s, i, b) for r, c, s, i, b in rows],
                                      "request_id string, SK_ID_CURR long, channel string, sent_at timestamp, ingested_at timestamp, body string")
        table.coalesce(1).write.mode("append").parquet(str(source))
        stream_request_health(spark, str(source), output, max_files_per_trigger=1)  # each time a restart from the checkpoint
        health = {(r["channel"], r["hour"].astimezone(UTC)): tuple(r)[2:] for r in read_request_health(spark, output).collect()}
        assert len(health) == i + 1
    assert health == {("web", at(9)): (2, 1, 1, 1, 2 * 86400 + 900.0), ("app", at(12, day=2)): (1, 0, 0, 0, 0.0), ("web", at(10)): (1, 0, 0, 0, 0.0)}
