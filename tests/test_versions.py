"""Tables replaced part by part: what readers see and open. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from apledger.operators.ingest import due_batches
from apledger.plans.orchestration import export_changed_weeks
from apledger.plans.versions import VersionedTables

SCHEMA = "day date, n int"
DAY = dt.date(2026, 8, 14)


def rows(spark, *pairs):
    return spark.createDataFrame([(DAY + dt.timedelta(d), n) for d, n in pairs], SCHEMA)


def seen(table, parts=None):
    return sorted((r.day - DAY).days * 100 + r.n for r in table.read("t", SCHEMA, parts).collect())


def test_the_last_commit_wins_and_only_current_writes_are_opened(spark, tmp_path):
    table = VersionedTables(spark, str(tmp_path), "day")
    assert seen(table) == []
    table.replace({"t": rows(spark, (0, 1), (1, 1))}, [DAY, DAY + dt.timedelta(1)])
    table.replace({"t": rows(spark, (0, 2), (1, 9))}, [DAY])  # the row of the other part has no effect
    assert seen(table) == [2, 101] and seen(table, [DAY]) == [2]
    assert table.replace({"t": rows(spark)}, [DAY]) == 3
    assert seen(table) == [101]
    table.replace({"t": rows(spark, (0, 3), (1, 3))}, [DAY, DAY + dt.timedelta(1)])
    assert seen(table) == [3, 103] and len({f.rsplit("write=")[1][:32] for f in table.read("t", SCHEMA).inputFiles()}) == 1


def test_writers_that_meet_lose_nothing(spark, tmp_path, monkeypatch):
    first, second = (VersionedTables(spark, str(tmp_path), "day") for _ in range(2))
    first.replace({"t": rows(spark, (0, 1))}, [DAY])
    stale = second.current()
    first.replace({"t": rows(spark, (1, 1))}, [DAY + dt.timedelta(1)])
    real, answers = second.current, [stale]
    monkeypatch.setattr(second, "current", lambda: answers.pop() if answers else real())
    assert second.replace({"t": rows(spark, (2, 1))}, [DAY + dt.timedelta(2)]) == 3
    assert seen(first) == [1, 101, 201]


def test_a_failed_write_is_not_seen(spark, tmp_path):
    table = VersionedTables(spark, str(tmp_path), "day")
    table.replace({"t": rows(spark, (0, 1))}, [DAY])
    rows(spark, (0, 7)).write.partitionBy("day").parquet(str(tmp_path / "t/write=lost"))
    assert seen(table) == [1]


def test_only_changed_weeks_are_exported(spark, tmp_path):
    site = VersionedTables(spark, str(tmp_path), "day")
    maps = lambda *pairs: rows(spark, *pairs).withColumn("m", F.create_map(F.lit("k"), "n"))
    export = lambda *pairs: export_changed_weeks({"a": rows(spark, *pairs), "b": maps(*pairs)}, site)
    assert export((0, 1), (7, 1), (7, 2)) == {"a": 3, "b": 3}
    before = set(site.read("a").inputFiles())
    assert export((7, 2), (7, 1), (0, 1)) == {"a": 0, "b": 0} and set(site.read("a").inputFiles()) == before
    assert export((0, 1), (7, 1), (14, 5)) == {"a": 2, "b": 2}
    assert sorted((r.day - DAY).days for r in site.read("b").collect()) == [0, 7, 14]
    assert export((7, 1)) == {"a": 0, "b": 0}  # weeks that are gone leave no stale rows
    assert [r.n for r in site.read("a").collect()] == [1]


def test_a_second_run_imports_only_new_files(spark):
    ledger = lambda **days: spark.createDataFrame([(DAY + dt.timedelta(int(d[1:])), [f"/ap/u/{f}" for f in files]) for d, files in days.items()],
                                                  "extraction_date date, files_processed array<string>")
    selection = spark.createDataFrame([(DAY + dt.timedelta(d), "u", f"/ap/u/{f}") for d, f in
                                       [(0, "incoming/old"), (7, "archive/2026/08/A"), (7, "incoming/B"), (14, "incoming/C")]],
                                      "extraction_date date, drop_folder string, file_path string")
    due = lambda known: sorted(r.file_path.rsplit("/")[-1] for r in due_batches(selection, known).collect())
    assert due(ledger(d0=[]).limit(0)) == ["C"]
    assert due(ledger(d7=["incoming/A", "incoming/B"])) == ["C"]  # A has only moved to the archive
    assert due(ledger(d7=["incoming/A", "archive/2026/08/B"], d14=["incoming/C"])) == ["A", "B"]  # B came again
    assert due(ledger(d7=["archive/2026/08/A", "incoming/B"], d14=["incoming/C"])) == []
