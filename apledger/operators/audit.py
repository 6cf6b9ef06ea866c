"""Text audit of free-text values, and mapping of exported records to one canonical layout."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Findings and the pattern each is searched with.
_PATTERNS = (
    ("replacement_char", "�"),
    ("control_char", r"[\x00-\x08\x0B\x0C\x0E-\x1F]"),
    ("del_char", r"\x7F"),
    ("mojibake", r"[ÂÃ][\u0080-¿]|â[\u0080-¿]{2}|ðŸ"),
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    ("guid", r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[1-5][0-9A-Fa-f]{3}-[89abAB][0-9A-Fa-f]{3}-[0-9A-Fa-f]{12}"),
    ("url", r"(?i)https?://(?!(127\.0\.0\.1|localhost)([:/?#]|$))"),
)


def findings(value: Column, deny: tuple[str, ...]) -> Column:
    """Array of finding names for one text value."""
    checks = [F.when(value.rlike(p), F.lit(name)) for name, p in _PATTERNS]
    if deny:
        words = "|".join(re.escape(w.lower()) for w in deny)
        checks.append(F.when(F.lower(value).rlike(f"(?<![a-z0-9])({words})(?![a-z0-9])"), F.lit("deny_word")))
    return F.array_compact(F.array(*checks))


def text_audit(erp_lines: DataFrame, change_files: DataFrame, sla_snapshot_rows: DataFrame,
               deny: tuple[str, ...] = ("confidential", "password")) -> DataFrame:
    ref = F.concat_ws("#", F.col("file_path"), F.col("source_row").cast("string"))
    erp = erp_lines.select(F.lit("erp_lines").alias("table_name"), ref.alias("row_ref"),
                           F.explode(F.array(F.struct(F.lit("vendor_name").alias("c"), F.col("vendor_name").alias("v")),
                                             F.struct(F.lit("reference").alias("c"), F.col("reference").alias("v"))))
                           .alias("cv"))
    erp = erp.select("table_name", F.col("cv.c").alias("column_name"), "row_ref", F.col("cv.v").alias("value"))
    chg = change_files.select(F.lit("change_files").alias("table_name"), F.lit("body").alias("column_name"),
                              F.col("file_name").alias("row_ref"), F.col("body").alias("value"))
    sla = sla_snapshot_rows.select("file_name", "row_no", F.explode("fields").alias("f")).select(
        F.lit("sla_snapshot_rows").alias("table_name"), F.lit("fields").alias("column_name"),
        F.concat_ws("#", "file_name", F.col("row_no").cast("string"), F.col("f").getField("name")).alias("row_ref"),
        F.col("f").getField("value").alias("value"))
    values = erp.unionByName(chg).unionByName(sla).where(F.col("value").isNotNull())
    return (values.select("table_name", "column_name", "row_ref", F.explode(findings(F.col("value"), deny)).alias("finding"))
            .distinct())


# Canonical layout: each output field with the aliases tried in order, and its default.
CANONICAL_FIELDS = (
    ("record_id", ("record_id", "id", "invoice_id", "document_number", "email_key", "action_key"), None),
    ("amount", ("amount", "total_amount", "value"), "0"),
    ("owner", ("owner", "team_member", "member"), "Unassigned"),
    ("status", ("status", "sla_status", "weekly_status"), "unknown"),
    ("country", ("country", "country_code"), "Other"),
)


def canonical_records(df: DataFrame) -> DataFrame:
    """Map any exported layout to (record_id, amount, owner, status, country) by first non-empty alias."""
    cols = {c.lower(): c for c in df.columns}
    out = []
    for name, aliases, default in CANONICAL_FIELDS:
        present = [F.nullif(F.trim(F.col(cols[a]).cast("string")), F.lit("")) for a in aliases if a in cols]
        out.append(F.coalesce(*present, F.lit(default)).alias(name))
    mapped = df.select(*out)
    return mapped.select(
        "record_id", F.col("amount").try_cast("decimal(18,4)").alias("amount"), "owner", "status", "country",
        F.when(F.col("record_id").isNull(), F.lit("record_id is empty")).alias("error"))
