"""Import window, de-duplication and classification on rows built here."""
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from apledger.operators import ingest
from apledger.plans.pipeline import Pipeline
from apledger.session import SORTED_SCAN_BYTES, session_conf
from apledger.sources.tables import SourceTables

D = dt.date(2026, 8, 14)


@pytest.mark.parametrize("days,window", [
    ((6, 10, 13), (7, 13)),
    ((6, 10), (6, 10)),
    ((13,), (13, 13)),
    ((), (7, 13)),
])
def test_import_window_cases(spark, days, window):
    rows = [(D, dt.date(2026, 8, d)) for d in days] or [(D, None)]
    classified = spark.createDataFrame(rows, "extraction_date date, entry_date date")
    batches = spark.createDataFrame([(D,)], "extraction_date date")
    w = ingest.import_window(classified, batches).first()
    assert (w.week_start.day, w.week_end.day) == window


def test_dedup_keeps_first_row_and_null_keys_compare_equal(spark):
    rows = [(D, None, "S1", dt.date(2026, 8, 10), "SYS-A", "/b.xlsx", 5, "late"),
            (D, None, "S1", dt.date(2026, 8, 10), "SYS-A", "/a.xlsx", 9, "first"),
            (D, "N1", "S1", dt.date(2026, 8, 10), "SYS-A", "/a.xlsx", 3, "other key"),
            (dt.date(2026, 8, 21), None, "S1", dt.date(2026, 8, 10), "SYS-A", "/c.xlsx", 1, "other batch")]
    df = spark.createDataFrame(rows, "extraction_date date, document_number string, supplier_number string, "
                                     "posting_date date, system string, file_path string, source_row long, note string")
    got = {r.note for r in ingest.dedup_postings(df).collect()}
    assert got == {"first", "other key", "other batch"}
    assert ingest.dedup_postings(df.union(df)).count() == 3


def test_vendor_patterns_find_what_each_expression_finds(spark):
    patterns = ["e-bill", "scan+ ltd", "print.hub", "^ab", "x|gmbh$", "[0-9]{3}", "co*rp", "", None]
    names = ["my e-bill", "e bill", "scannn ltd", "scan ltd", "sca ltd", "printxhub", "printhub", "ab", "cab", "x", "a gmbh", "gmbh a", "n 123", "crp", "corp", "", None]
    rows = spark.createDataFrame([(n, None, None, None, None) for n in names],
                                 "vendor_name string, session_name string, company_code string, supplier_number string, reference string")
    rules = spark.createDataFrame([("vendor_pattern", p, None, None, None, None) for p in patterns],
                                  "rule_kind string, vendor_pattern string, session_name string, company_code string, supplier_number string, reference_prefix string")
    got = {r.vendor_name: r._upload for r in ingest.with_upload_flag(rows, rules).collect()}
    assert got == {n: n is not None and any(re.search(p, n) for p in patterns if p) for n in names}


def test_extract_names(spark):
    paths = ["/ap/u1/incoming/SYS-A_14_08_2026.xlsx", "/ap/u1/archive/2026/08/sys-b_14_08_2026.XLSX",
             "/ap/u1/incoming/UK_31_02_2026.xlsx", "/ap/u1/incoming/SYS-C_14_13_2026.xlsx",
             "/ap/u1/incoming/SYS-D_14_08_2026_v2.xlsx", "/ap/u1/incoming/SYS-E_14_08_2026.xlsx"]
    df = spark.createDataFrame([(p, 1) for p in paths], "file_path string, source_row long")
    cat = {r.file_path: r for r in ingest.extract_catalog(df).collect()}
    assert set(cat) == set(paths[:2])
    assert cat[paths[1]].system == "SYS-B" and cat[paths[1]].location == "archive"
    assert cat[paths[0]].drop_folder == "u1" and cat[paths[0]].extraction_date == D


def test_selection_prefers_archive_and_reimport_prefers_incoming(spark):
    paths = ["/ap/u1/incoming/SYS-A_14_08_2026.xlsx", "/ap/u1/archive/2026/08/SYS-A_14_08_2026.xlsx"]
    cat = ingest.extract_catalog(spark.createDataFrame([(p, 1) for p in paths], "file_path string, source_row long"))
    full = ingest.extract_selection(cat).first()
    one = ingest.batch_selection(cat, F.lit(D)).first()
    assert full.file_path == paths[1] and full.copies == 2
    assert one.file_path == paths[0]


def test_names_are_parsed_once_per_file_not_per_row(spark, tmp_path):
    paths = ["/ap/u1/incoming/UK_07_08_2026.xlsx", "/ap/u1/incoming/notes.xlsx"]
    spark.createDataFrame([(p, i) for p in paths for i in range(500)], "file_path string, source_row long").write.parquet(f"{tmp_path}/rows")
    cat = ingest.extract_catalog(spark.read.parquet(f"{tmp_path}/rows"))
    assert [r.file_path for r in cat.collect()] == paths[:1]
    assert not any(str(tmp_path) in f for f in cat.inputFiles())


def small_extract(spark, tmp_path):
    """Tables of one made-up extract file with two copies of one posting."""
    path = "/ap/u1/incoming/SYS-B_14_08_2026.xlsx"
    cells = ("RE", "2026-08-10", "2026-08-10", "2026-08-09", " u1", "Vendor", "77.0", "\u2003N1.0 ", "C1", "5.5", "ref", "s", None)
    names = ("document_type", "entry_date", "posting_date", "document_date", "user_id", "vendor_name", "supplier_number", "document_number",
             "company_code", "amount", "reference", "session_name", "payment_block")
    rules = "rule_kind string, session_name string, vendor_pattern string, company_code string, supplier_number string, reference_prefix string"
    return SourceTables(
        spark, str(tmp_path),
        erp_lines=spark.createDataFrame([(path, n, *cells) for n in (3, 2)], "file_path string, source_row long, " + ", ".join(f"{c} string" for c in names)),
        user_map=spark.createDataFrame([("SYS-B", "U1", "A")], "system string, user_id string, team_member string"),
        company_codes=spark.createDataFrame([("C1", "DE")], "company_code string, country string"),
        upload_rules=spark.createDataFrame([("vendor_pattern", None, "e-bill", None, None, None)], rules))


def test_generated_code_of_the_import_is_short_enough_to_be_compiled(spark, tmp_path, capsys):
    tables = small_extract(spark, tmp_path)
    window = spark.createDataFrame([(D, dt.date(2026, 8, 7), dt.date(2026, 8, 13))], "extraction_date date, week_start date, week_end date")
    rows = ingest.in_window(ingest.classified_postings(tables), window)
    with session_conf(spark, spark__sql__adaptive__enabled="false"):
        rows.select("*").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM only interprets longer methods


def test_figures_import_no_texts_and_the_same_invoices(spark, tmp_path):
    runs = []
    for columns in (ingest.INVOICE_COLUMNS, ingest.FIGURE_COLUMNS):
        run = Pipeline(spark, str(tmp_path), columns=columns)
        run.tables = small_extract(spark, tmp_path)
        runs.append(run.imported)
    full, narrow = runs
    assert narrow.columns == list(ingest.FIGURE_COLUMNS) and "vendor_name" not in narrow.columns
    assert narrow.collect() == full.select(*ingest.FIGURE_COLUMNS).collect()
    assert [(r.source_row, r.supplier_number, r.document_number) for r in full.collect()] == [(2, "77", "N1")]


def test_tasks_of_the_import_scan_no_more_than_they_can_sort_in_memory(spark, tmp_path, monkeypatch):
    name, scans = "spark.sql.files.maxPartitionBytes", {}
    monkeypatch.setattr(ingest, "stored", lambda df, kind: scans.setdefault(kind, spark.conf.get(name)) and df)
    for given, expected in (("128m", SORTED_SCAN_BYTES), ("1m", 1 << 20)):
        with session_conf(spark, **{name: given}):
            run = Pipeline(spark, str(tmp_path))
            run.tables = small_extract(spark, tmp_path)
            run.selection, run.window = ingest.extract_selection(run.catalog), spark.createDataFrame(
                [(D, dt.date(2026, 8, 7), dt.date(2026, 8, 13))], "extraction_date date, week_start date, week_end date")
            scans.clear()
            assert [r.source_row for r in run.imported.collect()] == [2]
            assert scans == {"imported": str(expected)} and spark.conf.get(name) == given
