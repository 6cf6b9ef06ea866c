import datetime as dt
import json

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from apledger.functions import cleaning, dates, jsontext


def test_json_string_matches_python_dumps(spark):
    values = ["plain", 'q"uote\\back', "Ünïcode", "emoji 😀", "ctl\x01\x7f\t\n", ""]
    got = spark.createDataFrame([(v,) for v in values], "s string").select(
        jsontext.json_string(F.col("s")).alias("j")).collect()
    assert [r.j for r in got] == [json.dumps(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.text(max_size=20))
def test_json_string_property(spark, text):
    got = spark.createDataFrame([(text,)], "s string").select(jsontext.json_string(F.col("s"))).first()[0]
    assert got == json.dumps(text)


def test_json_object_sorted_compact(spark):
    df = spark.createDataFrame([("2026-01-02", "Ä", 3)], "a string, b string, n int")
    got = df.select(jsontext.json_object({"date": F.col("a"), "who": F.col("b"), "count": F.col("n")},
                                         raw=("count",))).first()[0]
    assert got == json.dumps({"date": "2026-01-02", "who": "Ä", "count": 3}, sort_keys=True, separators=(",", ":"))


def test_snapshot_times(spark):
    cases = {
        "2026-10-22T12:24:55Z": (dt.datetime(2026, 10, 22, 12, 24, 55), "2026-10-22T12:24:55Z"),
        "2026-10-22T07:48:57+01:00": (dt.datetime(2026, 10, 22, 6, 48, 57), "2026-10-22T06:48:57Z"),
        "2026-10-22 08:07:36": (dt.datetime(2026, 10, 22, 8, 7, 36), "2026-10-22T08:07:36"),
        "01/12/2026 00:21": (dt.datetime(2026, 12, 1, 0, 21), "2026-12-01T00:21:00"),
        "2026-10-22": (dt.datetime(2026, 10, 22), "2026-10-22T00:00:00"),
        "2026-13-01": (None, None),
        "junk": (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string").select(
        "t", dates.parse_snapshot_time(F.col("t")).alias("p"))
    df = df.select("t", F.col("p.ts").alias("ts"), dates.snapshot_time_text(F.col("p.ts"), F.col("p.zoned")).alias("x"))
    for row in df.collect():
        assert (row.ts, row.x) == cases[row.t]


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([(" a100  ", "-1234.56", "1084.0", "2025-07-28 00:00:00")], "u string, a string, c string, d string")
    r = df.select(cleaning.clean_user_id(F.col("u")).alias("u"), cleaning.parse_amount(F.col("a")).alias("a"),
                  cleaning.clean_identifier(F.col("c")).alias("c"), cleaning.parse_extract_date(F.col("d")).alias("d")).first()
    assert r.u == "A100" and str(r.a) == "-1234.5600" and r.c == "1084" and r.d == dt.date(2025, 7, 28)
    bad = spark.createDataFrame([("nan", "1,234.50", "nan", "n/a")], "u string, a string, c string, d string").select(
        cleaning.clean_user_id(F.col("u")), cleaning.parse_amount(F.col("a")), cleaning.clean_identifier(F.col("c")),
        cleaning.parse_extract_date(F.col("d"))).first()
    assert tuple(bad) == ("", None, None, None)


def test_friday_and_monday_weeks(spark):
    r = spark.range(1).select(
        dates.friday_week_start(F.lit("2026-08-13").cast("date")),
        dates.friday_week_start(F.lit("2026-08-14").cast("date")),
        dates.monday_week_start(F.lit("2026-08-16").cast("date")),
        dates.week_label(F.lit("2026-08-07").cast("date"), F.lit("2026-08-13").cast("date"))).first()
    assert tuple(r) == (dt.date(2026, 8, 7), dt.date(2026, 8, 14), dt.date(2026, 8, 10), "07 Aug - 13 Aug 2026")
