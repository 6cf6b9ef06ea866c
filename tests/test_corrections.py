"""Worked cases for reassignment rules, credit transfers and the calendar fold.

All rows, members and change files below are made up for the tests.
"""
import datetime as dt
import hashlib
import json
import random

from pyspark.sql import functions as F

from apledger.operators import productivity, reassign

WEEK = dt.date(2026, 8, 7)
ED = dt.date(2026, 8, 14)


def _invoices(spark, days):
    rows = [(ED, WEEK, "C1", 2, dt.date(2026, 8, d), "/x.xlsx", i, "A", None, "S1") for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "extraction_date date, week_start date, company_code string, is_csv int, "
                                       "entry_date date, file_path string, source_row long, team_member string, "
                                       "original_team_member string, supplier_number string")


def _rules(spark):
    rows = [("wb", 9, WEEK, "C1", "ALL", "", "A", "B", None, 3, True, []),
            ("wb", 10, WEEK, "C1", "ALL", "", "B", "C", [2], None, True, [])]
    return spark.createDataFrame(rows, "workbook string, row_no long, week_start date, company_code string, "
                                       "scope string, supplier_number string, from_member string, to_member string, "
                                       "weekdays array<int>, invoice_count int, valid boolean, errors array<string>")


def test_rules_apply_in_order_and_preview_uses_imported_owners(spark):
    inv = _invoices(spark, [10, 10, 11, 12])
    out = reassign.owner_reassignment(inv, _rules(spark)).orderBy("source_row").collect()
    assert [r.team_member for r in out] == ["B", "B", "C", "A"]
    assert [r.original_team_member for r in out] == ["A", "A", "A", None]
    prev = {r.row_no: (r.matches, r.would_change) for r in reassign.reassign_preview(inv, _rules(spark)).collect()}
    assert prev == {9: (4, 3), 10: (0, 0)}


def test_rule_validation_lists_every_reason(spark):
    roster = spark.createDataFrame([("A", False, None), ("B", False, None)], "member string, is_former boolean, daily_target int")
    companies = spark.createDataFrame([("C1", "North")], "company_code string, country string")
    cells = [["2026-08-07", "Mon, Tue", "C1", "all", "", "A", "B", "2.9"],
             ["bad", "Sat", "ZZ", "SUPPLIER", "", "Q", "", "x"],
             ["", None, " "]]
    sheet = spark.createDataFrame([("wb", "Overrides", 9 + i, c) for i, c in enumerate(cells)],
                                  "workbook string, sheet string, row_no long, cells array<string>")
    got = {r.row_no: r for r in reassign.validate_reassignment_rules(sheet, roster, companies).collect()}
    assert set(got) == {9, 10}
    assert got[9].valid and got[9].weekdays == [1, 2] and got[9].invoice_count == 2 and got[9].scope == "ALL"
    assert not got[10].valid and len(got[10].errors) == 6


def _slice_rows(spark, rows):
    data = [(ED, WEEK, dt.date(2026, 8, 13), "manual", dt.date(2026, 8, d), m, c, t, 0, 0) for d, m, c, t in rows]
    return spark.createDataFrame(data, "extraction_date date, week_start date, week_end date, channel string, "
                                       "entry_date date, member string, country_key string, doc_key string, "
                                       "is_reversal int, is_credit_note int")


def _override(spark, count, country, doc):
    return spark.createDataFrame([("o1", WEEK, dt.date(2026, 8, 10), "A", "B", count, "manual", country, doc)],
                                 "override_id string, week_start date, date date, from_member string, "
                                 "to_member string, count int, work_type string, country string, document_type string")


def _transfer(spark, rows, override):
    members = spark.createDataFrame([("A",), ("B",)], "member string")
    sr = _slice_rows(spark, rows)
    day = productivity.member_day_buckets(sr, members)
    week = productivity.member_week_buckets(sr, members)
    index = productivity.week_index(sr)
    weekly, daily, _ = productivity.credit_transfer(day, week, index, override, members)
    return {r.member: r for r in weekly.collect()}, daily


def test_transfer_uses_marginal_counts_and_visits_days_in_order(spark):
    rows = [(7, "A", "North", "KR"), (7, "A", "North", "KR"), (10, "A", "North", "KR"),
            (12, "A", "North", "RE"), (12, "A", "South", "KR")]
    weekly, daily = _transfer(spark, rows, _override(spark, 3, "North", "KR"))
    a, b = weekly["A"], weekly["B"]
    assert a.total == 2 and a.by_country == {"North": 1, "South": 1} and a.by_doc_type == {"KR": 1, "RE": 1}
    assert b.total == 3 and b.by_country == {"North": 3} and b.by_doc_type == {"KR": 3}
    moved = {(r.entry_date.day, r.member): r.total for r in daily.collect()}
    assert moved[(7, "B")] == 1 and moved[(10, "B")] == 1 and moved[(12, "B")] == 1


def test_transfer_moves_weekly_only_when_no_day_can_give(spark):
    rows = [(10, "A", "North", "RE"), (11, "A", "South", "KR")]
    weekly, daily = _transfer(spark, rows, _override(spark, 1, "North", "KR"))
    assert weekly["A"].total == 1 and weekly["B"].total == 1
    assert sum(r.total for r in daily.where(F.col("member") == "B").collect()) == 0


def _moved_one_by_one(rows, overrides):
    """Totals per member after moving single credits, day by day."""
    days = {}
    for day, member, country, kind in rows:
        days.setdefault((member, day), []).append((country, kind))
    dates = sorted({r[0] for r in rows})
    for _, giver, taker, count, start in overrides:
        for day in [d for d in dates if d >= start] + [d for d in reversed(dates) if d < start]:
            while count and days.get((giver, day)):
                days.setdefault((taker, day), []).append(days[(giver, day)].pop())
                count -= 1
    return {k: len(v) for k, v in days.items() if v}


def test_random_transfers_of_totals_match_single_moves(spark):
    rnd = random.Random(4)
    rows = [(rnd.randint(7, 13), rnd.choice("ABC"), "North", "KR") for _ in range(60)]
    overrides = [(f"o{i}", *rnd.sample("ABC", 2), rnd.randint(1, 12), rnd.randint(7, 13)) for i in range(12)]
    overrides.sort(key=lambda o: (o[4], o[1], o[2], o[0]))
    members = spark.createDataFrame([("A",), ("B",), ("C",)], "member string")
    live = spark.createDataFrame([(i, WEEK, dt.date(2026, 8, d), g, t, n, "manual", " ", None) for i, g, t, n, d in overrides],
                                 "override_id string, week_start date, date date, from_member string, to_member string, "
                                 "count int, work_type string, country string, document_type string")
    sr = _slice_rows(spark, rows)
    weekly, daily, pairs = productivity.credit_transfer(productivity.member_day_buckets(sr, members), productivity.member_week_buckets(sr, members),
                                                 productivity.week_index(sr), live, members)
    want = _moved_one_by_one(rows, overrides)
    assert {(r.member, r.entry_date.day): r.total for r in daily.collect() if r.total} == want
    net = {m: sum(r[1] == m for r in rows) for m in "ABC"}
    for r in pairs.collect():
        net[r.from_member] -= r.credited
        net[r.to_member] += r.credited
    assert net == {r.member: r.total for r in weekly.collect()}
    assert {r.member: r.total for r in weekly.collect()} == {m: sum(n for (who, _), n in want.items() if who == m) for m in "ABC"}


def _change_file(name, added=(), deleted=(), app="ap-workbench"):
    body = {"version": 1, "app": app, "created_by": "tester", "added": list(added), "deleted": list(deleted)}
    return (name, "processed", dt.datetime(2026, 8, 20), json.dumps(body))


def test_buckets_read_the_invoices_once(spark, tmp_path):
    day = dt.date(2026, 8, 10)
    spark.createDataFrame([(day, "manual", day, "A", country, "RE", 0, 0) for country in ("DE", "DE", "FR")],
                          "extraction_date date, channel string, entry_date date, member string, country_key string, doc_key string, is_reversal int, "
                          "is_credit_note int").write.parquet(f"{tmp_path}/invoices")
    rows, members = spark.read.parquet(f"{tmp_path}/invoices"), spark.createDataFrame([("A",), ("B",)], "member string")
    for buckets in (productivity.member_day_buckets(rows, members), productivity.member_week_buckets(rows, members)):
        assert {r.member: (r.total, r.by_country) for r in buckets.collect()} == {"A": (3, {"DE": 2, "FR": 1}), "B": (0, {})}
        assert not any(f"{tmp_path}/invoices" in f for f in buckets.inputFiles())  # only the stored counts are read again
