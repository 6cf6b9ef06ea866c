"""What a re-import or pending corrections would change, and invoice and mailbox work side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apledger.operators.productivity import each_member

INVOICE_KEY = ("extraction_date", "system", "document_number", "supplier_number", "posting_date")
#: Columns whose change is reported, in binary order.
COMPARED = ("amount", "company_code", "document_type", "entry_date", "is_csv", "is_reversal", "team_member")


def out_of_date_batches(stored_selection: DataFrame, new_selection: DataFrame) -> DataFrame:
    """Batches that a re-import would take from other files than the stored ones; all others cannot differ."""
    files = lambda selection: selection.select("extraction_date", "file_path")
    return files(new_selection).exceptAll(files(stored_selection)).union(files(stored_selection).exceptAll(files(new_selection))).select("extraction_date").distinct()


def invoice_differences(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Invoices that only one side has, or that differ in a compared column.  Null key values are equal."""
    side = lambda rows, name: rows.select(*INVOICE_KEY, F.lit(name).alias("side"), F.struct(*COMPARED).alias("row"))
    of = lambda name: F.first(F.when(F.col("side") == name, F.col("row")), ignorenulls=True).alias(name)
    both = side(stored, "old").unionByName(side(new, "new")).groupBy(*INVOICE_KEY).agg(of("old"), of("new"))
    differs = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differs) > 0, "changed")
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*INVOICE_KEY, "change", F.when(F.col("change") == "changed", differs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                    F.col("old.team_member").alias("old_team_member"), F.col("new.team_member").alias("new_team_member"),
                    F.col("old.amount").alias("old_amount"), F.col("new.amount").alias("new_amount")))


def correction_effect(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Credited totals and working days that differ between two states of the corrections.

    Each state is given as credited weekly buckets and working days per member.
    """
    def state(credited: DataFrame, days: DataFrame, name: str) -> DataFrame:
        return credited.select("extraction_date", "channel", "member", F.col("total").alias(f"total_{name}")).join(
            days.select("extraction_date", "member", F.col("working_days").alias(f"days_{name}")), ["extraction_date", "member"], "left")

    both = state(*before, "before").join(state(*after, "after"), ["extraction_date", "channel", "member"], "full")
    same = F.col("total_before").eqNullSafe(F.col("total_after")) & F.col("days_before").eqNullSafe(F.col("days_after"))
    return both.where(~same).select("extraction_date", "channel", "member", "total_before", "total_after", "days_before", "days_after")


def _per_day(count: str) -> Column:
    return F.round(F.col(count).cast("decimal(18,0)") / F.col("working_days"), 2).cast("decimal(12,2)")


def team_workload(ledger: DataFrame, roster: DataFrame, credited: DataFrame, actions: DataFrame, working_days: DataFrame) -> DataFrame:
    """Credited invoices and actioned emails per batch and member, in total and per working day.

    Emails are unknown for batches that ended before the first recorded action.
    """
    keys = ["extraction_date", "member"]
    actioned = F.to_date("actioned_at")
    # Windows as single days: actions then find their batches by equality instead of a range join.
    days = ledger.select("extraction_date", F.explode(F.sequence("week_start", "week_end")).alias("day"))
    emails = (actions.select(F.col("owner").alias("member"), actioned.alias("day"), "mailbox", "email_key").distinct().join(days, "day")
              .groupBy(*keys).agg(F.count_distinct("mailbox", F.coalesce("email_key", F.lit(""))).alias("emails")))
    invoices = credited.groupBy(*keys).agg(F.sum("total").alias("invoices"))
    first = actions.select(F.min(actioned)).scalar()
    grid = ledger.select("extraction_date", "week_end").withColumn("member", each_member(roster))
    known = F.coalesce(F.col("week_end") >= first, F.lit(False))
    counted = (grid.join(invoices, keys, "left").join(emails, keys, "left").join(working_days, keys, "left")
               .select(*keys, F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
                       F.when(known, F.coalesce("emails", F.lit(0))).cast("long").alias("emails"), "working_days"))
    return counted.withColumns({"invoices_per_day": _per_day("invoices"), "emails_per_day": _per_day("emails")})
