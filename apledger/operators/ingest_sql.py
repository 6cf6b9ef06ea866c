"""Reference SQL (DuckDB dialect) for the import jobs, stated independently of the Spark plans.

Each constant computes one job's result over the input tables registered
as views under their own names; tests compare the Spark jobs with them.
"""

# Shared steps: catalog of valid extract files, the rebuild's file choice,
# cleaned and classified team rows, the import window and the invoice rows.
IMPORT_STEPS_SQL = r"""
WITH names AS (
  SELECT DISTINCT file_path, regexp_extract(file_path, '[^/]*$') AS name FROM erp_lines
), parsed AS (
  SELECT file_path,
         regexp_extract(file_path, '/ap/([^/]+)', 1) AS drop_folder,
         upper(regexp_extract(name, '^(SYS-A|SYS-B|SYS-C|SYS-D|UK)_(\d{2})_(\d{2})_(\d{4})\.xlsx$', 1, 'i')) AS system,
         try_strptime(regexp_extract(name, '_(\d{2})_(\d{2})_(\d{4})\.', 3) || '-' ||
                      regexp_extract(name, '_(\d{2})_(\d{2})_(\d{4})\.', 2) || '-' ||
                      regexp_extract(name, '_(\d{2})_(\d{2})_(\d{4})\.', 1), '%Y-%m-%d')::DATE AS extraction_date,
         CASE WHEN file_path LIKE '%/archive/%' THEN 'archive' ELSE 'incoming' END AS location,
         regexp_matches(name, '^(SYS-A|SYS-B|SYS-C|SYS-D|UK)_(\d{2})_(\d{2})_(\d{4})\.xlsx$', 'i') AS ok
  FROM names
), catalog AS (
  SELECT file_path, drop_folder, system, extraction_date, location FROM parsed
  WHERE ok AND extraction_date IS NOT NULL
), selection AS (
  SELECT drop_folder, system, extraction_date, file_path, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY drop_folder, system, extraction_date
                                 ORDER BY CASE WHEN location = 'archive' THEN 0 ELSE 1 END, file_path DESC) AS rk,
              count(*) OVER (PARTITION BY drop_folder, system, extraction_date) AS copies
    FROM catalog) WHERE rk = 1
), raw AS (
  SELECT s.extraction_date, s.drop_folder, s.system, e.*
  FROM erp_lines e JOIN selection s USING (file_path)
), cleaned AS (
  SELECT extraction_date, drop_folder, system, file_path, source_row, document_type,
         CASE WHEN system IN ('SYS-A', 'UK') THEN pd ELSE ed END AS entry_date, pd AS posting_date, dd AS document_date,
         CASE WHEN upper(uid) = 'NAN' THEN '' ELSE upper(uid) END AS user_id,
         vendor_name,
         CASE WHEN lower(regexp_replace(trim(supplier_number), '\.0$', '')) IN ('', 'none', 'nan') THEN NULL
              ELSE regexp_replace(trim(supplier_number), '\.0$', '') END AS supplier_number,
         CASE WHEN lower(regexp_replace(trim(document_number), '\.0$', '')) IN ('', 'none', 'nan') THEN NULL
              ELSE regexp_replace(trim(document_number), '\.0$', '') END AS document_number,
         CASE WHEN lower(regexp_replace(trim(company_code), '\.0$', '')) IN ('', 'none', 'nan') THEN NULL
              ELSE regexp_replace(trim(company_code), '\.0$', '') END AS company_code,
         CASE WHEN regexp_full_match(amount, '-?\d+(\.\d+)?') THEN TRY_CAST(amount AS DECIMAL(18,4)) END AS amount,
         reference, session_name, payment_block
  FROM (SELECT *,
          try_strptime(regexp_extract(posting_date, '^(\d{4}-\d{2}-\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1), '%Y-%m-%d')::DATE AS pd,
          try_strptime(regexp_extract(entry_date, '^(\d{4}-\d{2}-\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1), '%Y-%m-%d')::DATE AS ed,
          try_strptime(regexp_extract(document_date, '^(\d{4}-\d{2}-\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1), '%Y-%m-%d')::DATE AS dd,
          regexp_replace(replace(user_id, chr(160), ''), '^\s+|\s+$', '', 'g') AS uid
        FROM raw)
), team AS (
  SELECT c.*, u.team_member FROM cleaned c
  JOIN (SELECT DISTINCT system, user_id, team_member FROM user_map) u USING (system, user_id)
), flagged AS (
  SELECT t.*, coalesce(cc.country, 'Other') AS country,
         (EXISTS (SELECT 1 FROM upload_rules r WHERE r.rule_kind = 'session' AND r.session_name = trim(t.session_name))
          OR EXISTS (SELECT 1 FROM upload_rules r WHERE r.rule_kind = 'vendor_pattern'
                     AND regexp_matches(lower(t.vendor_name), r.vendor_pattern))
          OR EXISTS (SELECT 1 FROM upload_rules r WHERE r.rule_kind = 'supplier'
                     AND r.company_code = t.company_code AND r.supplier_number = t.supplier_number)
          OR EXISTS (SELECT 1 FROM upload_rules r WHERE r.rule_kind = 'supplier_prefix'
                     AND r.company_code = t.company_code AND r.supplier_number = t.supplier_number
                     AND starts_with(trim(t.reference), r.reference_prefix))) AS upload
  FROM team t LEFT JOIN (SELECT DISTINCT company_code, country FROM company_codes) cc USING (company_code)
), classified AS (
  SELECT extraction_date, drop_folder, system, file_path, source_row,
         CASE WHEN document_type = '1H' AND coalesce(upload, false) THEN '1H-CSV' ELSE document_type END AS document_type,
         entry_date, posting_date, document_date, user_id, team_member, vendor_name, supplier_number,
         document_number, company_code, country, amount, reference, session_name, payment_block,
         CAST(CASE WHEN coalesce(upload, false) THEN 1 WHEN document_type = '1H' THEN 2 ELSE 0 END AS INTEGER) AS is_csv,
         CAST(CASE WHEN (CASE WHEN document_type = '1H' AND coalesce(upload, false) THEN '1H-CSV' ELSE document_type END)
                        IN ('KR', 'RE', 'RB', '1H', '1H-CSV') AND amount > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_reversal
  FROM flagged
), span AS (
  SELECT extraction_date, min(entry_date) AS lo, max(entry_date) AS hi FROM classified GROUP BY extraction_date
), import_window AS (
  SELECT d.extraction_date,
         CASE WHEN lo IS NULL OR (lo <= d.extraction_date - 7 AND hi >= d.extraction_date - 1)
              THEN d.extraction_date - 7 ELSE lo END AS week_start,
         CASE WHEN lo IS NULL OR (lo <= d.extraction_date - 7 AND hi >= d.extraction_date - 1)
              THEN d.extraction_date - 1 ELSE hi END AS week_end
  FROM (SELECT DISTINCT extraction_date FROM selection) d LEFT JOIN span USING (extraction_date)
), invoices AS (
  SELECT * FROM (
    SELECT c.*, w.week_start, w.week_end,
           row_number() OVER (PARTITION BY c.extraction_date, document_number, supplier_number, posting_date, system
                              ORDER BY file_path, source_row) AS rk
    FROM classified c JOIN import_window w USING (extraction_date)
    WHERE entry_date BETWEEN w.week_start AND w.week_end) WHERE rk = 1
)
"""

EXTRACT_CATALOG_SQL = IMPORT_STEPS_SQL + "SELECT file_path, drop_folder, system, extraction_date, location FROM catalog"

EXTRACT_SELECTION_SQL = IMPORT_STEPS_SQL + "SELECT * FROM selection"

MISSING_SYSTEMS_SQL = IMPORT_STEPS_SQL + """
SELECT p.drop_folder, p.extraction_date, s.system
FROM (SELECT DISTINCT drop_folder, extraction_date FROM catalog) p
CROSS JOIN (VALUES ('SYS-A'), ('SYS-B'), ('SYS-C'), ('SYS-D'), ('UK')) s(system)
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.drop_folder = p.drop_folder
                  AND c.extraction_date = p.extraction_date AND c.system = s.system)"""

CLASSIFIED_POSTINGS_SQL = IMPORT_STEPS_SQL + "SELECT * FROM classified"

IMPORT_WINDOW_SQL = IMPORT_STEPS_SQL + "SELECT * FROM import_window"

IMPORT_LEDGER_SQL = IMPORT_STEPS_SQL + """
SELECT w.extraction_date, w.week_start, w.week_end,
       list_sort(list_distinct(list(s.file_path))) AS files_processed,
       list_sort(list_distinct(list(s.system))) AS systems,
       coalesce(max(k.n), 0)::BIGINT AS total_rows
FROM import_window w JOIN selection s USING (extraction_date)
LEFT JOIN (SELECT extraction_date, count(*) AS n FROM invoices GROUP BY 1) k USING (extraction_date)
GROUP BY w.extraction_date, w.week_start, w.week_end"""

UNKNOWN_USERS_SQL = IMPORT_STEPS_SQL + """
SELECT extraction_date, system, file_path, user_id, count(*)::BIGINT AS row_count
FROM cleaned c
WHERE user_id <> '' AND NOT EXISTS (SELECT 1 FROM user_map u WHERE u.system = c.system AND u.user_id = c.user_id)
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 10"""

UNKNOWN_DOC_TYPES_SQL = IMPORT_STEPS_SQL + """
SELECT extraction_date, document_type, count(*)::BIGINT AS row_count
FROM team t
WHERE document_type IS NOT NULL AND document_type NOT IN (SELECT document_type FROM doc_type_labels)
GROUP BY 1, 2"""

MEMBER_ROSTER_SQL = """
SELECT m.member, coalesce(r.is_former, false) AS is_former, NOT coalesce(r.is_former, false) AS is_active,
       CAST(coalesce(r.daily_target, 100) AS INTEGER) AS daily_target
FROM (SELECT DISTINCT team_member AS member FROM user_map) m LEFT JOIN team_roster r USING (member)"""
