"""CSV exports, written by these tests, as typed tables with a profile."""

import pytest

from creditspark.sources.exports import ExportError, ingest_exports
from creditspark.sources.tables import CSV_NULL_TOKENS

HISTORIES = {"bureau": ["id", "amount", "never exported"]}


def write(folder, **exports):
    for name, text in exports.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")


def ingest(spark, folder, output="typed"):
    profile = ingest_exports(spark, str(folder), str(folder / output), ["applications"], HISTORIES)
    assert profile.columns == ["table_name", "column_name", "kind", "row_count", "missing_count", "mean"]
    return {(r[0], r[1]): tuple(r)[2:] for r in profile.collect()}


def test_types_missing_tokens_and_means(spark, tmp_path):
    tokens = "".join(f'{i},"{token}",{token}\n' for i, token in enumerate(CSV_NULL_TOKENS))
    n = len(CSV_NULL_TOKENS)
    write(tmp_path, applications='id,city,rate\n' + tokens + '100,XNA,1.5\n101,"a ""b"", c",-.5e1\n102, NA,inf\n',
          bureau="amount,id,extra\n1e3,1,x\n,2,x\n,2,x\n")
    assert ingest(spark, tmp_path) == {
        ("applications", "id"): ("numeric", n + 3, 0, pytest.approx((sum(range(n)) + 303) / (n + 3))),
        ("applications", "city"): ("string", n + 3, n, None),
        ("applications", "rate"): ("numeric", n + 3, n, -1.75),
        ("bureau", "id"): ("numeric", 3, 0, pytest.approx(5 / 3)), ("bureau", "amount"): ("numeric", 3, 2, 1000.0)}
    typed = spark.read.parquet(str(tmp_path / "typed" / "applications.parquet"))
    assert [t for _, t in typed.dtypes] == ["bigint", "string", "double"]
    assert [r["city"] for r in typed.where("id > 99").orderBy("id").collect()] == ["XNA", 'a "b", c', " NA"]
    assert spark.read.parquet(str(tmp_path / "typed" / "bureau.parquet")).columns == ["id", "amount"]


def test_an_absent_history_is_told_from_an_unreadable_one(spark, tmp_path):
    write(tmp_path, applications="id,empty\n1,\n")
    with pytest.warns(UserWarning, match="bureau"):
        assert ingest(spark, tmp_path) == {("applications", "id"): ("numeric", 1, 0, 1.0), ("applications", "empty"): ("numeric", 1, 1, None)}
    for torn in ("", "id,amount\n1,2\n3\n", "id,amount\n1,2,3\n"):
        write(tmp_path, bureau=torn)
        with pytest.raises(Exception, match="header|MALFORMED|FAILFAST|FAILED_READ_FILE"):
            ingest(spark, tmp_path, "again")


def test_an_absent_application_file_fails(spark, tmp_path):
    with pytest.raises(ExportError, match="applications"):
        ingest(spark, tmp_path)
