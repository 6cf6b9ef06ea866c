"""Import of ERP extract rows into the invoice table.

Plan shape: the distinct file paths (a partial aggregate over one column)
give the small extract catalog; the chosen files are written down and joined
to the rows; rows are cleaned, attributed through the user map, classified by
the upload rules, filtered to each
batch's detected entry-date window and de-duplicated by a grouped ``min``
that combines map-side, so a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apledger.config import DEFAULT_CONFIG, PipelineConfig
from apledger.functions.cleaning import (
    clean_identifiers, clean_user_id, parse_amount, parse_extract_date, strip_text)
from apledger.session import small_scans, stored
from apledger.sources.tables import SourceTables

STRING = "string"

INVOICE_COLUMNS = (
    "extraction_date", "week_start", "week_end", "drop_folder", "system", "file_path", "source_row",
    "document_type", "entry_date", "posting_date", "document_date", "user_id", "team_member",
    "original_team_member", "vendor_name", "supplier_number", "document_number", "company_code",
    "country", "amount", "reference", "session_name", "payment_block", "is_csv", "is_reversal",
)

_TYPES = {"source_row": "bigint", "amount": "decimal(18,4)", "is_csv": "int", "is_reversal": "int"} | dict.fromkeys(
    ("extraction_date", "week_start", "week_end", "entry_date", "posting_date", "document_date"), "date")
INVOICE_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, STRING)}" for c in INVOICE_COLUMNS)

#: What figures count by, and what the rules tell invoices apart by.
FIGURE_COLUMNS = (
    "extraction_date", "week_start", "week_end", "system", "file_path", "source_row", "document_type", "entry_date", "team_member",
    "original_team_member", "supplier_number", "company_code", "country", "amount", "is_csv", "is_reversal",
)

CLASSIFIED_COLUMNS = tuple(c for c in INVOICE_COLUMNS if c not in ("week_start", "week_end", "original_team_member"))
CLASSIFIED_COLUMNS = ("extraction_date", "drop_folder", "system", "file_path", "source_row") + tuple(
    c for c in CLASSIFIED_COLUMNS if c not in ("extraction_date", "drop_folder", "system", "file_path", "source_row"))


def _name_pattern(cfg: PipelineConfig) -> str:
    systems = "|".join(s.replace("-", r"\-") for s in cfg.systems)
    return rf"(?i)^({systems})_(\d{{2}})_(\d{{2}})_(\d{{4}})\.xlsx$"


def parse_extract_path(path: Column, cfg: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """Struct of (drop_folder, system, extraction_date, location) for a valid extract path, else null."""
    name = F.regexp_extract(path, r"[^/]*$", 0)
    pat = _name_pattern(cfg)
    ok = name.rlike(pat)
    day = F.concat(F.regexp_extract(name, pat, 4), F.lit("-"), F.regexp_extract(name, pat, 3),
                   F.lit("-"), F.regexp_extract(name, pat, 2))
    date = F.try_to_date(day, "yyyy-MM-dd")
    return F.when(ok & date.isNotNull(), F.struct(
        F.regexp_extract(path, r"/ap/([^/]+)", 1).alias("drop_folder"),
        F.upper(F.regexp_extract(name, pat, 1)).alias("system"),
        date.alias("extraction_date"),
        F.when(path.contains("/archive/"), F.lit("archive")).otherwise(F.lit("incoming")).alias("location"),
    ))


def extract_catalog(erp_lines: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per distinct extract path whose file name is a valid SYSTEM_DD_MM_YYYY.xlsx.

    The few paths are stored before they are parsed: the optimizer would
    otherwise move the test of the name in front of ``distinct``, to every row.
    """
    paths = stored(erp_lines.select("file_path").distinct(), "extract-paths")
    parsed = paths.select("file_path", parse_extract_path(F.col("file_path"), cfg).alias("p"))
    return parsed.where(F.col("p").isNotNull()).select(
        "file_path", "p.drop_folder", "p.system", "p.extraction_date", "p.location")


def extract_selection(catalog: DataFrame) -> DataFrame:
    """The file a full rebuild imports per (drop_folder, system, extraction_date).

    An archive copy wins over an incoming one; among equals the greatest path wins.
    """
    key = ["drop_folder", "system", "extraction_date"]
    w = Window.partitionBy(*key).orderBy(
        F.when(F.col("location") == "archive", 0).otherwise(1), F.col("file_path").desc())
    return (catalog
            .withColumn("_rank", F.row_number().over(w))
            .withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy(*key)))
            .where(F.col("_rank") == 1)
            .select("drop_folder", "system", "extraction_date", "file_path", "copies"))


def batch_selection(catalog: DataFrame, extraction_date: Column | None = None) -> DataFrame:
    """Files that a re-import of one batch, or of each batch, uses: incoming copies win, then the greatest path."""
    key = ["drop_folder", "system", "extraction_date"]
    w = Window.partitionBy(*key).orderBy(
        F.when(F.col("location") == "incoming", 0).otherwise(1), F.col("file_path").desc())
    return ((catalog if extraction_date is None else catalog.where(F.col("extraction_date") == extraction_date))
            .withColumn("_rank", F.row_number().over(w))
            .withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy(*key)))
            .where(F.col("_rank") == 1)
            .select("drop_folder", "system", "extraction_date", "file_path", "copies"))


def missing_systems(catalog: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected systems with no file for a (drop_folder, extraction_date) that has some file."""
    pairs = catalog.select("drop_folder", "extraction_date").distinct()
    expected = pairs.withColumn("system", F.explode(F.array(*[F.lit(s) for s in cfg.systems])))
    present = catalog.select("drop_folder", "extraction_date", "system")
    return expected.join(present, ["drop_folder", "extraction_date", "system"], "left_anti")


def selected_rows(erp_lines: DataFrame, selection: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw rows of the chosen files, tagged with their batch, system and folder."""
    chosen = selection.select("file_path", "drop_folder", "system", "extraction_date")
    return erp_lines.join(chosen, "file_path")


def with_upload_flag(rows: DataFrame, upload_rules: DataFrame) -> DataFrame:
    """Add ``_upload``: whether a cleaned posting matches any file-upload rule.

    Session and supplier rules are joined as tables, so there may be any
    number of them.  Vendor patterns are regular expressions without a key to
    join on; they become one expression.
    """
    kind = lambda name: upload_rules.where(F.col("rule_kind") == name)
    sessions = (kind("session").select(strip_text(F.col("session_name")).alias("_session")).where("_session <> ''")
                .distinct().withColumn("_by_session", F.lit(True)))
    supplier = (F.col("rule_kind") == "supplier")
    prefix = (F.col("rule_kind") == "supplier_prefix") & (F.col("reference_prefix") != "")
    pairs = (upload_rules.where(supplier | prefix).where("company_code <> '' and supplier_number <> ''")
             .groupBy("company_code", "supplier_number")
             .agg(F.bool_or(supplier).alias("_whole"), F.collect_set(F.when(prefix, F.col("reference_prefix"))).alias("_prefixes")))
    patterns = sorted(r[0] for r in kind("vendor_pattern").select("vendor_pattern").distinct().collect() if r[0])
    by_vendor = F.lower("vendor_name").rlike("|".join(f"(?:{p})" for p in patterns)) if patterns else F.lit(False)
    reference = strip_text(F.col("reference"))
    by_supplier = F.col("_whole") | F.exists("_prefixes", lambda p: reference.startswith(p))
    flag = [F.coalesce(c, F.lit(False)) for c in (F.col("_by_session"), by_vendor, by_supplier)]
    return (rows.withColumn("_session", strip_text(F.col("session_name"))).join(sessions, "_session", "left")
            .join(pairs, ["company_code", "supplier_number"], "left")
            .withColumn("_upload", flag[0] | flag[1] | flag[2]).drop("_session", "_by_session", "_whole", "_prefixes"))


def clean_rows(rows: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type and clean raw extract cells (dates, amounts, ids).

    The ids are cleaned as a list, by one expression.  With one for each, the
    code generated for the import is so long that the JVM never compiles it.
    """
    ids = ("supplier_number", "document_number", "company_code")
    rows = rows.withColumn("_ids", clean_identifiers(F.array(*ids)))
    posting = parse_extract_date(F.col("posting_date"))
    entry = F.when(F.col("system").isin(list(cfg.systems_without_entry_date)), posting).otherwise(
        parse_extract_date(F.col("entry_date")))
    return rows.select(
        "extraction_date", "drop_folder", "system", "file_path", "source_row", "document_type",
        entry.alias("entry_date"), posting.alias("posting_date"),
        parse_extract_date(F.col("document_date")).alias("document_date"),
        clean_user_id(F.col("user_id")).alias("user_id"),
        "vendor_name",
        *[F.col("_ids")[i].alias(c) for i, c in enumerate(ids)],
        parse_amount(F.col("amount")).alias("amount"),
        "reference", "session_name", "payment_block",
    )


def attribute_owner(rows: DataFrame, user_map: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep rows whose (system, user_id) is mapped, adding the team member."""
    users = user_map.select("system", "user_id", "team_member").distinct()
    return rows.join(users, ["system", "user_id"])


def classify(rows: DataFrame, company_codes: DataFrame, upload_rules: DataFrame,
             cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add country, channel (is_csv) and reversal flag; rename file-uploaded 1H postings."""
    companies = company_codes.select("company_code", "country").distinct()
    with_country = (rows.join(companies, "company_code", "left")
                    .withColumn("country", F.coalesce(F.col("country"), F.lit("Other"))))
    is_csv = (F.when(F.col("_upload"), F.lit(1))
              .when(F.col("document_type") == cfg.portal_type, F.lit(2)).otherwise(F.lit(0)))
    out = with_upload_flag(with_country, upload_rules).withColumn("is_csv", is_csv.cast("int")).drop("_upload")
    out = out.withColumn("document_type", F.when(
        (F.col("document_type") == cfg.portal_type) & (F.col("is_csv") == 1), F.lit(cfg.file_upload_type)
    ).otherwise(F.col("document_type")))
    reversal = F.col("document_type").isin(list(cfg.reversal_types)) & (F.col("amount") > 0)
    out = out.withColumn("is_reversal", F.when(reversal, 1).otherwise(0).cast("int"))
    return out.select(*CLASSIFIED_COLUMNS)


def classified_postings(t: SourceTables, selection: DataFrame | None = None,
                        cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned, attributed and classified rows of the selected extract files."""
    if selection is None:
        selection = extract_selection(extract_catalog(t.erp_lines, cfg))
    rows = clean_rows(selected_rows(t.erp_lines, selection, cfg), cfg)
    return classify(attribute_owner(rows, t.user_map, cfg), t.company_codes, t.upload_rules, cfg)


def team_entry_dates(t: SourceTables, selection: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """(extraction_date, entry_date) of the team rows, from a narrow four-column scan."""
    rows = selected_rows(t.erp_lines.select("file_path", "user_id", "entry_date", "posting_date"), selection, cfg)
    posting = parse_extract_date(F.col("posting_date"))
    entry = F.when(F.col("system").isin(list(cfg.systems_without_entry_date)), posting).otherwise(
        parse_extract_date(F.col("entry_date")))
    narrow = rows.select("extraction_date", "system", clean_user_id(F.col("user_id")).alias("user_id"),
                         entry.alias("entry_date"))
    return attribute_owner(narrow, t.user_map, cfg).select("extraction_date", "entry_date")


def import_window(classified: DataFrame, batches: DataFrame) -> DataFrame:
    """Covered entry-date window per batch.

    Nominal window is D-7 .. D-1; it is kept when the team rows reach both
    ends or no date parses, otherwise the rows' own min .. max is used.
    ``classified`` needs only extraction_date and entry_date.
    """
    span = classified.groupBy("extraction_date").agg(
        F.min("entry_date").alias("lo"), F.max("entry_date").alias("hi"))
    d = F.col("extraction_date")
    nominal_lo, nominal_hi = F.date_sub(d, 7), F.date_sub(d, 1)
    nominal = F.col("lo").isNull() | ((F.col("lo") <= nominal_lo) & (F.col("hi") >= nominal_hi))
    return (batches.select("extraction_date").distinct().join(span, "extraction_date", "left")
            .select("extraction_date",
                    F.when(nominal, nominal_lo).otherwise(F.col("lo")).alias("week_start"),
                    F.when(nominal, nominal_hi).otherwise(F.col("hi")).alias("week_end")))


def in_window(classified: DataFrame, window: DataFrame) -> DataFrame:
    """Rows whose entry date lies in the window of their batch."""
    return (classified.join(window, "extraction_date")
            .where(F.col("entry_date").between(F.col("week_start"), F.col("week_end"))))


POSTING_KEY = ("extraction_date", "document_number", "supplier_number", "posting_date", "system")


def dedup_postings(rows: DataFrame) -> DataFrame:
    """First row per (document_number, supplier_number, posting_date, system) within a batch.

    First means smallest (file_path, source_row); null keys compare equal.
    A grouped ``min`` over a struct led by the order key combines map-side.
    """
    key = POSTING_KEY
    rest = [c for c in rows.columns if c not in key]
    ordered = ["file_path", "source_row"] + [c for c in rest if c not in ("file_path", "source_row")]
    first = rows.groupBy(*key).agg(F.min(F.struct(*ordered)).alias("_first"))
    return first.select(*key, *[F.col(f"_first.{c}").alias(c) for c in ordered])


def uncounted_postings(classified: DataFrame, imported: DataFrame, window: DataFrame) -> DataFrame:
    """Team postings that the import left out, why, and the first batch that counts the same work.

    With the imported rows they hold every classified row once.
    """
    key = ["document_number", "supplier_number", "posting_date", "system"]
    left_out = classified.join(imported.select("file_path", "source_row"), ["file_path", "source_row"], "left_anti")
    counted = imported.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.min("extraction_date").alias("counted_in"))
    same_work = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    # Windows as single days: rows then find theirs by equality instead of a range join.
    days = window.select(F.explode(F.sequence("week_start", "week_end")).alias("_day")).distinct()
    own = window.select("extraction_date", "week_start", "week_end")
    reason = (F.when(F.col("entry_date").isNull(), F.lit("no_date"))
              .when(~F.col("entry_date").between(F.col("week_start"), F.col("week_end")), F.lit("outside_window"))
              .otherwise(F.lit("duplicate")))
    return (left_out.join(own, "extraction_date").join(counted, same_work, "left")
            .join(days, F.col("entry_date") == F.col("_day"), "left")
            .select("file_path", "source_row", "extraction_date", "system", "team_member", "entry_date", "document_number",
                    "amount", reason.alias("reason"), "counted_in", F.col("_day").isNotNull().alias("week_imported")))


def finish_invoices(rows: DataFrame, columns: tuple[str, ...] = INVOICE_COLUMNS) -> DataFrame:
    """Invoices of windowed rows, each posting once; other columns than these are never sorted or moved."""
    read = dict.fromkeys(c for c in (*POSTING_KEY, *columns) if c != "original_team_member")
    return dedup_postings(rows.select(*read)).withColumn("original_team_member", F.lit(None).cast(STRING)).select(*columns)


def stored_invoices(rows: DataFrame, name: str, columns: tuple[str, ...] = INVOICE_COLUMNS) -> DataFrame:
    """Store :func:`finish_invoices`, whose tasks sort the rows that they scan."""
    with small_scans(rows.sparkSession):
        return stored(finish_invoices(rows, columns), name)


def batch_reimport(t: SourceTables, extraction_date=None, cfg: PipelineConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Invoice rows and ledger row of one batch re-imported with incoming copies winning.

    ``extraction_date`` defaults to the latest date in the extract catalog.
    """
    catalog = extract_catalog(t.erp_lines, cfg)
    if extraction_date is None:
        selection = batch_selection(catalog, catalog.select(F.max("extraction_date")).scalar())
    else:
        selection = batch_selection(catalog, F.lit(extraction_date).cast("date"))
    return import_files(t, selection, cfg)


def due_batches(selection: DataFrame, ledger: DataFrame) -> DataFrame:
    """Chosen files of the batches whose files the ledger does not list yet.

    The ledger's earliest batch is the first one looked at; without any batch
    it is the latest extract.  A file that has only moved to the archive since
    its import is the same file.
    """
    first = F.coalesce(ledger.select(F.min("extraction_date")).scalar(), selection.select(F.max("extraction_date")).scalar())
    recorded = ledger.select("extraction_date", F.explode("files_processed").alias("_recorded"))
    incoming = F.concat(F.lit("/ap/"), F.col("drop_folder"), F.lit("/incoming/"), F.regexp_extract("file_path", r"[^/]*$", 0))
    files = selection.where(F.col("extraction_date") >= first)
    # An incoming copy that is chosen has its own path here, so an older archive copy of it does not count.
    names = files.withColumn("_recorded", F.explode(F.array_distinct(F.array("file_path", incoming))))
    known = names.join(recorded, ["extraction_date", "_recorded"], "left_semi").select("file_path")
    new = files.join(known, "file_path", "left_anti").select("extraction_date")
    return files.join(new.distinct(), "extraction_date", "left_semi")


def import_files(t: SourceTables, selection: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Invoice rows and ledger rows of the batches in a selection of files, each over its own rows."""
    selection = stored(selection, "selection")
    classified = classified_postings(t, selection, cfg)
    window = stored(import_window(team_entry_dates(t, selection, cfg), selection), "import-window")
    invoices = stored_invoices(in_window(classified, window), "batch")
    return {"selection": selection, "window": window, "invoices": invoices,
            "ledger": import_ledger(selection, window, invoices)}


def import_ledger(selection: DataFrame, window: DataFrame, invoices: DataFrame) -> DataFrame:
    """One ledger row per selected batch: window, files used, systems and rows kept."""
    files = selection.groupBy("extraction_date").agg(
        F.array_sort(F.collect_set("file_path")).alias("files_processed"),
        F.array_sort(F.collect_set("system")).alias("systems"))
    kept = invoices.groupBy("extraction_date").agg(F.count(F.lit(1)).alias("total_rows"))
    return (files.join(window, "extraction_date").join(kept, "extraction_date", "left")
            .select("extraction_date", "week_start", "week_end", "files_processed", "systems",
                    F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows")))


def _split_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("is_csv") == 0).alias("manual"),
            F.count_if(F.col("is_csv") == 1).alias("csv"),
            F.count_if(F.col("is_csv") == 2).alias("envoy")]


def import_summary(classified: DataFrame, windowed: DataFrame) -> DataFrame:
    """Batch-level counts before the window and member-level counts after it."""
    batch = classified.withColumn("scope", F.lit("batch")).withColumn("team_member", F.lit(None).cast(STRING))
    member = windowed.select(*classified.columns).withColumn("scope", F.lit("member"))
    both = batch.unionByName(member)
    keys = ["extraction_date", "scope", "team_member"]
    fine = both.groupBy(*keys, "country").agg(*_split_counts(), F.sum("is_reversal").alias("reversals"))
    return fine.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("total", "manual", "csv", "envoy", "reversals")],
        F.map_from_entries(F.collect_list(F.struct("country", F.col("total").cast("long")))).alias("by_country"))


def unknown_users(t: SourceTables, selection: DataFrame, threshold: int | None = None,
                  cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unmapped, non-blank users with at least ``threshold`` rows in one selected file."""
    threshold = cfg.unknown_user_threshold if threshold is None else threshold
    rows = selected_rows(t.erp_lines.select("file_path", "user_id"), selection, cfg).select(
        "extraction_date", "system", "file_path", clean_user_id(F.col("user_id")).alias("user_id"))
    users = t.user_map.select("system", "user_id").distinct()
    unmapped = rows.where(F.col("user_id") != "").join(users, ["system", "user_id"], "left_anti")
    return (unmapped.groupBy("extraction_date", "system", "file_path", "user_id")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") >= threshold))


def unknown_doc_types(t: SourceTables, selection: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Document types of team rows (exact text) with no label, per batch."""
    rows = selected_rows(t.erp_lines.select("file_path", "user_id", "document_type"), selection, cfg)
    team = attribute_owner(rows.withColumn("user_id", clean_user_id(F.col("user_id"))), t.user_map, cfg)
    labels = t.doc_type_labels.select("document_type").distinct()
    return (team.where(F.col("document_type").isNotNull())
            .join(labels, "document_type", "left_anti")
            .groupBy("extraction_date", "document_type").agg(F.count(F.lit(1)).alias("row_count")))


def import_reconciliation(ledger: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each ledger row beside the invoice rows actually stored for its batch."""
    actual = invoices.groupBy("extraction_date").agg(
        F.count(F.lit(1)).alias("actual_rows"),
        F.min("entry_date").alias("min_entry_date"), F.max("entry_date").alias("max_entry_date"))
    latest = ledger.select(F.max("extraction_date")).scalar()
    return (ledger.join(actual, "extraction_date", "left")
            .select("extraction_date", "week_start", "week_end",
                    F.col("total_rows").alias("ledger_rows"),
                    F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long").alias("actual_rows"),
                    "min_entry_date", "max_entry_date",
                    (F.col("extraction_date") == latest).alias("is_latest"),
                    (F.col("total_rows") == F.coalesce(F.col("actual_rows"), F.lit(0))).alias("matches")))
