"""Import jobs against their reference SQL, run by DuckDB over the same tables."""
import os
from decimal import Decimal

import duckdb
import pytest

from apledger.operators import ingest_sql, summaries_sql
from apledger.plans import jobs

TABLES = ("erp_lines", "user_map", "team_roster", "company_codes", "doc_type_labels", "upload_rules")
CASES = {
    "extract_catalog": ingest_sql.EXTRACT_CATALOG_SQL,
    "extract_selection": ingest_sql.EXTRACT_SELECTION_SQL,
    "missing_systems": ingest_sql.MISSING_SYSTEMS_SQL,
    "classified_postings": ingest_sql.CLASSIFIED_POSTINGS_SQL,
    "import_window": ingest_sql.IMPORT_WINDOW_SQL,
    "import_ledger": ingest_sql.IMPORT_LEDGER_SQL,
    "unknown_users": ingest_sql.UNKNOWN_USERS_SQL,
    "unknown_doc_types": ingest_sql.UNKNOWN_DOC_TYPES_SQL,
    "member_roster": ingest_sql.MEMBER_ROSTER_SQL,
    "doc_type_summary": summaries_sql.DOC_TYPE_SUMMARY_SQL,
    "trend_weekly": summaries_sql.TREND_WEEKLY_SQL,
    "doc_type_breakdown": summaries_sql.DOC_TYPE_BREAKDOWN_SQL,
    "import_reconciliation": summaries_sql.IMPORT_RECONCILIATION_SQL,
}


def _norm(v):
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.0001")))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, tables)
    cur = _duck(tables).execute(CASES[name])
    cols = [d[0] for d in cur.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected
