"""Reports over small tables whose figures are worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest

from apledger.operators import audit, productivity, summaries

FIRST, SECOND, THIRD = date(2025, 1, 10), date(2025, 1, 17), date(2025, 1, 24)
MONDAY = {FIRST: date(2025, 1, 6), SECOND: date(2025, 1, 13), THIRD: date(2025, 1, 20)}


def figures(df, *left_out):
    """Rows as tuples in order, with decimals as plain numbers and without the columns left out."""
    plain = lambda v: float(v) if isinstance(v, Decimal) else v
    return [tuple(plain(v) for v in row) for row in df.drop(*left_out).collect()]


@pytest.fixture(scope="module")
def invoices(spark):
    rows = [(FIRST, 6, "Ana", "ES", "RE", "SYS-A", 0, "100", 0),
            (FIRST, 6, "Ana", "ES", "KG", "SYS-A", 0, "-20", 0),
            (FIRST, 7, "Ana", "PT", "1H", "SYS-B", 2, "5.5", 0),
            (FIRST, 7, "Bo", None, "RE", "SYS-B", 1, None, 1),
            (SECOND, 13, "Bo", "ES", "RE", "UK", 0, "7", 0)]
    return spark.createDataFrame(
        [(batch, MONDAY[batch], batch, date(2025, 1, day), *rest[:5], amount and Decimal(amount), reversal, "extract", n)
         for n, (batch, day, *rest, amount, reversal) in enumerate(rows)],
        "extraction_date date, week_start date, week_end date, entry_date date, team_member string, country string, document_type string,"
        "system string, is_csv int, amount decimal(18,4), is_reversal int, file_path string, source_row long")


@pytest.mark.parametrize("report, expected", [
    (summaries.daily_summary, {(FIRST, date(2025, 1, 6), "Ana", 2, 2, 0, 0, 80.0), (FIRST, date(2025, 1, 7), "Ana", 1, 0, 0, 1, 5.5),
                               (FIRST, date(2025, 1, 7), "Bo", 1, 0, 1, 0, None), (SECOND, date(2025, 1, 13), "Bo", 1, 1, 0, 0, 7.0)}),
    (summaries.weekly_summary, {(FIRST, "Ana", 3, 2, 0, 1, 85.5, 2), (FIRST, "Bo", 1, 0, 1, 0, None, 0), (SECOND, "Bo", 1, 1, 0, 0, 7.0, 1)}),
    (summaries.country_summary, {(FIRST, "ES", 2, 2, 0, 0, 80.0, 1), (FIRST, "PT", 1, 0, 0, 1, 5.5, 1),
                                 (FIRST, None, 1, 0, 1, 0, None, 1), (SECOND, "ES", 1, 1, 0, 0, 7.0, 1)}),
    (summaries.system_summary, {(FIRST, "SYS-A", 2, 2, 0, 0, 80.0, 1), (FIRST, "SYS-B", 2, 0, 1, 1, 5.5, 2), (SECOND, "UK", 1, 1, 0, 0, 7.0, 1)}),
    (summaries.doc_type_summary, {(FIRST, "RE", 2, 1, 1, 0, 100.0), (FIRST, "KG", 1, 1, 0, 0, -20.0),
                                  (FIRST, "1H", 1, 0, 0, 1, 5.5), (SECOND, "RE", 1, 1, 0, 0, 7.0)}),
    (summaries.kpi_overview, {(FIRST, 4, 2, 2, 2.0, 2, 1, 1), (SECOND, 1, 1, 1, 1.0, 1, 0, 0)}),
    (summaries.quality_rates, {(FIRST, "Ana", 3, 0, 1, 0.0, 1 / 3), (FIRST, "Bo", 1, 1, 0, 1.0, 0.0), (SECOND, "Bo", 1, 0, 0, 0.0, 0.0)}),
    (summaries.latest_week, {(SECOND, "extract", 4, "Bo", date(2025, 1, 13), "RE", 0, 7.0)}),
])
def test_figures_per_group(invoices, report, expected):
    found = figures(report(invoices), "week_start", "week_end")
    assert set(found) == expected and len(found) == len(expected)


@pytest.mark.parametrize("report, expected", [
    (summaries.member_daily_performance, [(FIRST, "Ana", date(2025, 1, 6), 2, 2, 0, 0), (FIRST, "Ana", date(2025, 1, 7), 1, 0, 0, 1),
                                          (FIRST, "Bo", date(2025, 1, 7), 1, 0, 1, 0), (SECOND, "Bo", date(2025, 1, 13), 1, 1, 0, 0)]),
    (summaries.member_weekly_totals, [(FIRST, "Ana", 3, 2, 0, 1), (FIRST, "Bo", 1, 0, 1, 0), (SECOND, "Bo", 1, 1, 0, 0)]),
    (summaries.country_breakdown, [(FIRST, "ES", 2, 80.0, 1), (FIRST, "PT", 1, 5.5, 2), (FIRST, None, 1, None, 3), (SECOND, "ES", 1, 7.0, 1)]),
    (summaries.doc_type_breakdown, [(FIRST, "RE", 2, 100.0, 1), (FIRST, "1H", 1, 5.5, 2), (FIRST, "KG", 1, -20.0, 3), (SECOND, "RE", 1, 7.0, 1)]),
    (summaries.trend_weekly, [(FIRST, 4, 2, 1, 1, 85.5), (SECOND, 1, 1, 0, 0, 7.0)]),
])
def test_ordered_reports(invoices, report, expected):
    assert figures(report(invoices), "week_start", "week_end") == expected


@pytest.fixture(scope="module")
def credited(spark):
    return spark.createDataFrame(
        [(FIRST, "manual", "Ana", 3, {"ES": 2, "PT": 1}, {"RE": 3}), (FIRST, "envoy", "Ana", 1, {"ES": 1}, {}),
         (FIRST, "manual", "Bo", 0, {}, {}), (FIRST, "envoy", "Bo", 0, {}, {}),
         (SECOND, "csv", "Ana", 0, {}, {}), (SECOND, "csv", "Bo", 4, {"es": 4}, {"KG": 4})],
        "extraction_date date, channel string, member string, total long, by_country map<string,long>, by_doc_type map<string,long>")


@pytest.fixture(scope="module")
def index(spark):
    return spark.createDataFrame([(FIRST, "envoy", MONDAY[FIRST], 2), (FIRST, "manual", MONDAY[FIRST], 4), (SECOND, "csv", MONDAY[SECOND], 5)],
                                 "extraction_date date, channel string, week_start date, working_days int")


def test_cube_takes_the_days_of_the_first_channel(credited, index):
    found = figures(productivity.trend_cube(credited, index))
    assert [(*r[:2], *(n or 0 for n in r[2:])) for r in found] == [
        (SECOND, "Ana", 0, 0, 0, 5), (SECOND, "Bo", 0, 4, 0, 5), (FIRST, "Ana", 3, 0, 1, 4), (FIRST, "Bo", 0, 0, 0, 4)]


def test_control_totals_and_filter_lists(credited, index, invoices):
    assert set(figures(productivity.control_totals(index, credited, invoices))) == {
        ("manual", 1, 3, None), ("csv", 1, 4, None), ("envoy", 1, 1, None), ("detail", 2, 5, 92.5)}
    assert set(figures(productivity.filter_domains(credited))) == {
        ("country", "ES", 1), ("country", "PT", 2), ("country", "es", 3), ("document_type", "KG", 1), ("document_type", "RE", 2)}


def test_two_latest_weeks_of_each_channel_are_core(spark):
    weeks = spark.createDataFrame([(b, "manual", MONDAY[b]) for b in MONDAY] + [(FIRST, "csv", MONDAY[FIRST])],
                                  "extraction_date date, channel string, week_start date")
    assert set(figures(productivity.week_tiers(weeks), "week_start")) == {
        (THIRD, "manual", 1, "core"), (SECOND, "manual", 2, "core"), (FIRST, "manual", 3, "historical"), (FIRST, "csv", 1, "core")}


def test_ranks_and_changes_against_the_batch_before(spark):
    weekly = spark.createDataFrame([(FIRST, "Ana", 5), (FIRST, "Bo", 5), (FIRST, "Cy", 2), (FIRST, "Dee", 0),
                                    (SECOND, "Ana", 1), (SECOND, "Cy", 9), (SECOND, "Dee", 3)], "extraction_date date, team_member string, total long")
    assert set(figures(productivity.member_rank(weekly))) == {
        (FIRST, "Ana", 5, 1, None, None), (FIRST, "Bo", 5, 1, None, None), (FIRST, "Cy", 2, 3, None, None), (FIRST, "Dee", 0, 4, None, None),
        (SECOND, "Cy", 9, 1, 3, 2), (SECOND, "Dee", 3, 2, 4, 2), (SECOND, "Ana", 1, 3, 1, -2)}
    changed = [r[1:] for r in figures(productivity.week_over_week(weekly)) if r[0] == SECOND]
    assert set(changed) == {("Ana", 1, 5, -4, -80.0, "down"), ("Cy", 9, 2, 7, 350.0, "up"), ("Dee", 3, 0, 3, None, "up")}


def test_working_days_and_targets(spark, credited):
    roster = spark.createDataFrame([("Ana", True, 2), ("Bo", True, 10), ("Cy", False, 5)], "member string, is_active boolean, daily_target int")
    ledger = spark.createDataFrame([(FIRST, MONDAY[FIRST])], "extraction_date date, week_start date")
    absences = spark.createDataFrame([(MONDAY[FIRST], "Ana", "Half Day"), (MONDAY[FIRST], "Ana", "Half Day")] + [(MONDAY[FIRST], "Bo", "Holiday")] * 6
                                     + [(MONDAY[SECOND], "Cy", "Sickness")], "week_start date, member string, type string")
    working = productivity.member_working_days(ledger, absences, roster)
    assert set(figures(working)) == {(FIRST, "Ana", 1.0, 4.0), (FIRST, "Bo", 6.0, 1.0), (FIRST, "Cy", 0.0, 5.0)}
    reached = productivity.target_attainment(credited.where("channel <> 'csv'"), roster, working)
    assert set(figures(reached)) == {(FIRST, "Ana", 4, 2, 4.0, 0.5), (FIRST, "Bo", 0, 10, 1.0, 0.0)}


def test_text_audit_names_each_finding(spark):
    # Names, addresses and damaged characters are made up for this test.
    lines = spark.createDataFrame([("x", 2, "Acme � Ltd", "ask a.b@example.com"), ("x", 3, "plain", "http://localhost:80/a"),
                                   ("x", 4, None, "https://example.com"), ("x", 5, "a\x01b", "c\x7f"), ("x", 6, "tab\there", "")],
                                  "file_path string, source_row long, vendor_name string, reference string")
    files = spark.createDataFrame([("a.json", "Confidential, see note"), ("b.json", "confidentially")], "file_name string, body string")
    mails = spark.createDataFrame([("m", 1, [("Subject", "cafÃ©"), ("Owner", None)])],
                                  "file_name string, row_no long, fields array<struct<name:string,value:string>>")
    assert {(r.column_name, r.row_ref, r.finding) for r in audit.text_audit(lines, files, mails).collect()} == {
        ("vendor_name", "x#2", "replacement_char"), ("reference", "x#2", "email"), ("reference", "x#4", "url"),
        ("vendor_name", "x#5", "control_char"), ("reference", "x#5", "del_char"), ("body", "a.json", "deny_word"),
        ("fields", "m#1#Subject", "mojibake")}


def test_canonical_layout_takes_the_first_filled_alias(spark):
    exported = spark.createDataFrame([(" ", "D1", "12.5", "Ana", None), (None, None, None, " ", "PT"), ("7", "D2", "many", None, "ES")],
                                     "ID string, document_number string, total_amount string, member string, country_code string")
    assert figures(audit.canonical_records(exported)) == [
        ("D1", 12.5, "Ana", "unknown", "Other", None), (None, 0.0, "Unassigned", "unknown", "PT", "record_id is empty"),
        ("7", None, "Unassigned", "unknown", "ES", None)]
