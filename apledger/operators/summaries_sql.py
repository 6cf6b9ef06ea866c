"""Reference SQL (DuckDB dialect) for the views that owner reassignment cannot change.

Reassignment moves only owners, so counts and amounts per batch and
document type, and the ledger reconciliation, follow from the import steps.
"""

from apledger.operators.ingest_sql import IMPORT_STEPS_SQL

DOC_TYPE_SUMMARY_SQL = IMPORT_STEPS_SQL + """
SELECT extraction_date, week_start, week_end, document_type, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE is_csv = 0)::BIGINT AS manual, count(*) FILTER (WHERE is_csv = 1)::BIGINT AS csv,
       count(*) FILTER (WHERE is_csv = 2)::BIGINT AS envoy, sum(amount) AS total_amount
FROM invoices GROUP BY 1, 2, 3, 4"""

TREND_WEEKLY_SQL = IMPORT_STEPS_SQL + """
SELECT extraction_date, week_start, week_end, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE is_csv = 0)::BIGINT AS manual, count(*) FILTER (WHERE is_csv = 1)::BIGINT AS csv,
       count(*) FILTER (WHERE is_csv = 2)::BIGINT AS envoy, sum(amount) AS total_amount
FROM invoices GROUP BY 1, 2, 3"""

DOC_TYPE_BREAKDOWN_SQL = IMPORT_STEPS_SQL + """
SELECT extraction_date, document_type, total, total_amount,
       CAST(row_number() OVER (PARTITION BY extraction_date ORDER BY total DESC, document_type ASC NULLS LAST) AS INTEGER)
         AS rank_in_batch
FROM (SELECT extraction_date, document_type, count(*)::BIGINT AS total, sum(amount) AS total_amount
      FROM invoices GROUP BY 1, 2)"""

IMPORT_RECONCILIATION_SQL = IMPORT_STEPS_SQL + """
, ledger AS (
  SELECT w.extraction_date, w.week_start, w.week_end, coalesce(k.n, 0)::BIGINT AS total_rows
  FROM import_window w LEFT JOIN (SELECT extraction_date, count(*) AS n FROM invoices GROUP BY 1) k USING (extraction_date)
)
SELECT l.extraction_date, l.week_start, l.week_end, l.total_rows AS ledger_rows, coalesce(a.n, 0)::BIGINT AS actual_rows,
       a.lo AS min_entry_date, a.hi AS max_entry_date,
       l.extraction_date = (SELECT max(extraction_date) FROM ledger) AS is_latest,
       l.total_rows = coalesce(a.n, 0) AS matches
FROM ledger l LEFT JOIN (SELECT extraction_date, count(*) AS n, min(entry_date) AS lo, max(entry_date) AS hi
                         FROM invoices GROUP BY 1) a USING (extraction_date)"""
