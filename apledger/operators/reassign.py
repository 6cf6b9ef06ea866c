"""Reassignment of envoy invoices to other owners by ordered workbook rules.

Rules apply in sheet order and each sees the result of the previous one,
but only rules of the same (week_start, company_code) interact, so each such
group runs through its rules on its own.  Rules treat invoices alike that
have the same weekday, supplier and owner, except that a rule with a count
changes only the first ones.  All counts of a group together reach no further
than their sum into any set of alike invoices.  So only that many of each set
are looked at one by one, and one row stands for all others: a group's work
depends on its rules and members, not on how many invoices it has.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apledger.config import DEFAULT_CONFIG, PipelineConfig
from apledger.functions.cleaning import int_part, parse_day_first_or_iso, sheet_text, strip_text
from apledger.functions.dates import weekday_sunday0
from apledger.session import stored

RULE_COLUMNS = ("workbook", "row_no", "week_start", "company_code", "scope", "supplier_number",
                "from_member", "to_member", "weekdays", "invoice_count", "valid", "errors")


def _cell(i: int) -> Column:
    return sheet_text(F.try_element_at(F.col("cells"), F.lit(i)))


def _non_blank_rows(sheet_rows: DataFrame, sheet: str, first_row: int) -> DataFrame:
    return sheet_rows.where(
        (F.col("sheet") == sheet) & (F.col("row_no") >= first_row)
        & F.exists(F.col("cells"), lambda c: F.coalesce(strip_text(c), F.lit("")) != ""))


def _member_flag(df: DataFrame, col: str, members: DataFrame, flag: str) -> DataFrame:
    m = members.select(F.col("member").alias(col), F.lit(True).alias(flag))
    return df.join(m, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def validate_reassignment_rules(sheet_rows: DataFrame, team_roster: DataFrame, company_codes: DataFrame,
                                cfg: PipelineConfig = DEFAULT_CONFIG, week_start=None) -> DataFrame:
    """Parse Overrides rows into rules; every failed check is listed in ``errors``."""
    raw = _non_blank_rows(sheet_rows, "Overrides", cfg.overrides_first_row).select(
        "workbook", "row_no",
        _cell(1).alias("week_text"), _cell(2).alias("day"), _cell(3).alias("company_code"),
        _cell(4).alias("scope_text"), _cell(5).alias("supplier_number"), _cell(6).alias("from_member"),
        _cell(7).alias("to_member"), _cell(8).alias("count_text"))
    members = team_roster.select("member").distinct()
    companies = company_codes.select("company_code").distinct().withColumn("_known_company", F.lit(True))
    df = _member_flag(raw, "to_member", members, "_known_to")
    df = _member_flag(df, "from_member", members, "_known_from")
    df = df.join(companies, "company_code", "left")

    day_items = F.transform(F.split(F.col("day"), ","), lambda x: F.trim(x))
    names = F.array(*[F.lit(d) for d in cfg.rule_weekdays])
    full_week = F.upper(F.col("day")) == "FULL WEEK"
    list_ok = F.forall(day_items, lambda x: F.array_contains(names, x))
    scope = F.upper(F.col("scope_text"))
    week = parse_day_first_or_iso(F.col("week_text"))
    errors = F.array_compact(F.array(
        F.when(F.col("week_text") == "", F.lit("week_start is required"))
         .when(week.isNull(), F.lit("week_start is not a date")),
        F.when(F.col("to_member") == "", F.lit("to_member is required"))
         .when(~F.col("_known_to"), F.lit("to_member is not a team member")),
        F.when((F.col("from_member") != "") & ~F.col("_known_from"), F.lit("from_member is not a team member")),
        F.when(F.col("company_code") == "", F.lit("company_code is required"))
         .when(F.col("_known_company").isNull(), F.lit("company_code is unknown")),
        F.when(~scope.isin("ALL", "SUPPLIER"), F.lit("scope must be ALL or SUPPLIER")),
        F.when((scope == "SUPPLIER") & (F.col("supplier_number") == ""), F.lit("scope SUPPLIER needs a supplier")),
        F.when(F.col("day") == "", F.lit("day is required"))
         .when(~full_week & ~list_ok, F.lit("day must be FULL WEEK or a list of Mon-Fri")),
        F.when(int_part(F.col("count_text")).isNotNull() & int_part(F.col("count_text")).try_cast("int").isNull(),
               F.lit("count is too large")),
    ))
    # Sunday = 0, so the position in Mon..Fri is the weekday number.
    weekdays = F.when(~full_week & list_ok, F.transform(day_items, lambda x: F.array_position(names, x).cast("int")))
    out = df.select(
        "workbook", "row_no", week.alias("week_start"), "company_code", scope.alias("scope"),
        "supplier_number", "from_member", "to_member", weekdays.alias("weekdays"),
        int_part(F.col("count_text")).try_cast("int").alias("invoice_count"),
        (F.size(errors) == 0).alias("valid"), errors.alias("errors"))
    if week_start is not None:
        out = out.where(F.col("week_start") == F.lit(week_start).cast("date"))
    return out


def _rule_matches(rows_owner: Column) -> Column:
    """Match condition of a joined rule (columns prefixed r_) against an invoice row."""
    day_ok = F.col("r_weekdays").isNull() | F.array_contains(F.col("r_weekdays"), weekday_sunday0(F.col("entry_date")))
    supplier_ok = (F.col("r_scope") != "SUPPLIER") | (F.col("supplier_number") == F.col("r_supplier_number"))
    owner_ok = (F.col("r_from_member") == "") | (rows_owner == F.col("r_from_member"))
    return F.col("r_rank").isNotNull() & day_ok & F.coalesce(supplier_ok, F.lit(False)) & F.coalesce(owner_ok, F.lit(False))


def _ranked_rules(rules: DataFrame) -> DataFrame:
    valid = rules.where(F.col("valid"))
    w = Window.partitionBy("week_start", "company_code").orderBy("workbook", "row_no")
    return valid.withColumn("r_rank", F.row_number().over(w)).select(
        "week_start", "company_code", "r_rank", "workbook", "row_no",
        *[F.col(c).alias(f"r_{c}") for c in ("scope", "supplier_number", "from_member", "to_member",
                                                 "weekdays", "invoice_count")])


_ORDER = ("entry_date", "extraction_date", "file_path", "source_row")
_GROUP = ["week_start", "company_code"]
#: What rules can tell apart; a supplier only if a rule of the group names it.
_ALIKE = ["weekday", "supplier", "team_member", "original_team_member"]
_OUTCOME = ("week_start date, company_code string, weekday int, supplier string, team_member string, original_team_member string, "
            "single boolean, file_path string, source_row bigint, owner string, first_owner string")


def _apply_rules(rows: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Owner and first original owner of the rows of one group after all its rules.

    Rows that stand for many alike ones come last, where no count reaches them.
    """
    columns = [column.split()[0] for column in _OUTCOME.split(", ")]
    if rows.empty:
        return rows.assign(owner=None, first_owner=None).reindex(columns=columns)
    rows = rows.sort_values(["single", "day", "batch_day", "file_path", "source_row"], ascending=[False, True, True, True, True])
    names = pd.concat([rows["team_member"], rows["original_team_member"], rules["r_from_member"], rules["r_to_member"]])
    codes, known = pd.factorize(names)  # null is -1
    owner, first, givers, takers = np.split(codes, np.cumsum([len(rows), len(rows), len(rules)]))
    owner, first = owner.copy(), first.copy()
    weekday, supplier = rows["weekday"].fillna(-1).to_numpy(int), rows["supplier"].to_numpy()
    on_weekday = {day: weekday == day for day in range(7)}
    of_supplier = {s: supplier == s for s in rules.loc[rules["r_scope"] == "SUPPLIER", "r_supplier_number"].unique()}
    for at in np.argsort(rules["r_rank"].to_numpy()):
        rule = rules.iloc[at]
        hit = np.ones(len(rows), bool) if rule.r_from_member == "" else (owner == givers[at]) & (owner >= 0)
        if rule.r_weekdays is not None:
            hit &= np.any([on_weekday[day] for day in rule.r_weekdays], axis=0)
        if rule.r_scope == "SUPPLIER":
            hit &= of_supplier[rule.r_supplier_number]
        hit = np.flatnonzero(hit)
        if rule.r_invoice_count > 0:
            hit = hit[:int(rule.r_invoice_count)]
        first[hit] = np.where(first[hit] < 0, owner[hit], first[hit])
        owner[hit] = takers[at]
    named = np.append(np.asarray(known, object), None)
    return rows.assign(owner=named[owner], first_owner=named[first])[columns]


def owner_reassignment(invoices: DataFrame, rules: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Apply valid rules in (workbook, row_no) order to envoy invoices; row count is preserved.

    Only narrow rows of groups with rules are looked at, and only the changed
    owners are stored, so a report that reads few columns of the result reads
    few columns of the invoices.
    """
    ranked = stored(_ranked_rules(rules), "ranked-rules")
    if ranked.isEmpty():
        return invoices
    count = F.greatest(F.coalesce("r_invoice_count", F.lit(0)), F.lit(0))
    reach = ranked.groupBy(*_GROUP).agg(F.sum(count).alias("reach"))
    named = (ranked.where(F.col("r_scope") == "SUPPLIER")
             .select(*_GROUP, F.col("r_supplier_number").alias("supplier_number"), F.col("r_supplier_number").alias("supplier")).distinct())
    envoy = F.coalesce(F.col("is_csv") == 2, F.lit(False))
    place = F.row_number().over(Window.partitionBy(*_GROUP, *_ALIKE).orderBy(*_ORDER))
    rows = (invoices.where(envoy).join(reach, _GROUP).join(named, [*_GROUP, "supplier_number"], "left")
            .withColumn("weekday", weekday_sunday0(F.col("entry_date")).cast("int"))
            .select(*_GROUP, *_ALIKE, "file_path", "source_row", F.coalesce(F.unix_date("entry_date"), F.lit(-10**9)).alias("day"),
                    F.unix_date("extraction_date").alias("batch_day"), (place <= F.col("reach")).alias("single")))
    rows = stored(rows, "ruled-rows")
    many = rows.where(~F.col("single")).select(*_GROUP, *_ALIKE, "single").distinct()
    items = rows.where("single").unionByName(many, allowMissingColumns=True)
    # Long chains cost time, not bytes, so the groups are dealt to a fixed number of tasks.
    tasks = int(invoices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    items, chains = (df.repartition(tasks, *_GROUP).groupBy(*_GROUP) for df in (items, ranked))
    outcome = stored(items.cogroup(chains).applyInPandas(_apply_rules, _OUTCOME), "rule-outcome")
    outcome = outcome.where(F.col("first_owner").isNotNull())
    change = [F.col("owner").alias("_owner"), F.col("first_owner").alias("_first_owner")]
    alike = outcome.where(~F.col("single")).select(*[F.col(c).alias(f"_{c}") for c in _GROUP + _ALIKE], *change)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _GROUP + _ALIKE])
    changed = stored(outcome.where("single").select("file_path", "source_row", *change).unionByName(
        rows.where(~F.col("single")).join(alike, same).select("file_path", "source_row", "_owner", "_first_owner")), "new-owners")
    after = (invoices.where(envoy).join(changed, ["file_path", "source_row"], "left")
             .withColumn("team_member", F.coalesce("_owner", "team_member"))
             .withColumn("original_team_member", F.coalesce("_first_owner", "original_team_member"))
             .select(*invoices.columns))
    return invoices.where(~envoy).unionByName(after)


def reassign_preview(invoices: DataFrame, rules: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows each valid rule would touch, judged against the imported owners."""
    ranked = _ranked_rules(rules)
    envoy = invoices.where(F.col("is_csv") == 2).select(
        "week_start", "company_code", "entry_date", "supplier_number", "team_member")
    j = envoy.join(ranked, ["week_start", "company_code"])
    counts = j.where(_rule_matches(F.col("team_member"))).groupBy("workbook", "row_no").agg(
        F.count(F.lit(1)).alias("matches"))
    out = ranked.select("workbook", "row_no", "r_invoice_count").join(counts, ["workbook", "row_no"], "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    capped = F.col("r_invoice_count").isNotNull() & (F.col("r_invoice_count") > 0)
    return out.select("workbook", "row_no", matches.alias("matches"),
                      F.when(capped, F.least(matches, F.col("r_invoice_count").cast("long")))
                      .otherwise(matches).alias("would_change"))
