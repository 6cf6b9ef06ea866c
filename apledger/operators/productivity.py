"""Productivity buckets per slice, member and day, and credit transfers between members.

A slice is one (extraction_date, channel).  Buckets are exact grouped counts;
the zero buckets of roster members who posted nothing come from exploding
the roster per slice date.  Credit transfers depend on each other's order, so
they run per slice in ``applyInPandas`` over the already aggregated buckets
(roster x days x dimensions, never raw rows); slices without overrides bypass
Python entirely.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apledger.config import DEFAULT_CONFIG, PipelineConfig
from apledger.functions.dates import week_label
from apledger.session import cut_lineage

EMPTY_MAP = "cast(map() as map<string,bigint>)"
BUCKET_COLUMNS = ("total", "by_country", "by_doc_type", "reversal_count", "credit_note_count")


def channel_of(is_csv: Column, cfg: PipelineConfig = DEFAULT_CONFIG) -> Column:
    expr = None
    for code, name in cfg.channels:
        expr = F.when(is_csv == code, F.lit(name)) if expr is None else expr.when(is_csv == code, F.lit(name))
    return expr


def each_member(roster: DataFrame) -> Column:
    """One row per roster member, for grids that list everyone; the roster stays on the executors."""
    return F.explode(roster.select(F.array_sort(F.collect_set("member"))).scalar())


def slice_rows(invoices: DataFrame, ledger: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Invoices of ledger batches with their channel and bucket dimensions."""
    batches = ledger.select("extraction_date")
    rows = invoices.join(batches, "extraction_date", "left_semi")
    country = F.when(F.coalesce(F.trim(F.col("country")), F.lit("")) == "", F.lit("Other")).otherwise(F.col("country"))
    doc = F.when(F.coalesce(F.trim(F.col("document_type")), F.lit("")) == "", F.lit(None)).otherwise(F.col("document_type"))
    return rows.select("extraction_date", "week_start", "week_end", channel_of(F.col("is_csv"), cfg).alias("channel"),
                       "entry_date", F.col("team_member").alias("member"), country.alias("country_key"),
                       doc.alias("doc_key"), "is_reversal",
                       F.col("document_type").isin(list(cfg.credit_note_types)).cast("int").alias("is_credit_note"))


def _counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Counts per key, country and document type; stored, so that the invoices are read once for all that buckets hold."""
    return cut_lineage(rows.groupBy(*keys, "country_key", "doc_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_reversal").alias("r"), F.sum("is_credit_note").alias("c")))


def _buckets(fine: DataFrame, keys: list[str]) -> DataFrame:
    """Exact buckets per key from :func:`_counts`: total, maps by country and document type, flag counts."""
    by_c = fine.groupBy(*keys, "country_key").agg(F.sum("n").alias("n")).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("country_key", F.col("n").cast("long")))).alias("by_country"),
        F.sum("n").cast("long").alias("total"))
    by_d = fine.where(F.col("doc_key").isNotNull()).groupBy(*keys, "doc_key").agg(F.sum("n").alias("n")) \
        .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("doc_key", F.col("n").cast("long")))).alias("by_doc_type"))
    flags = fine.groupBy(*keys).agg(F.sum("r").cast("long").alias("reversal_count"),
                                    F.sum("c").cast("long").alias("credit_note_count"))
    return (by_c.join(flags, keys).join(by_d, keys, "left")
            .withColumn("by_doc_type", F.coalesce(F.col("by_doc_type"), F.expr(EMPTY_MAP))))


def _with_zero_grid(buckets: DataFrame, frame: DataFrame, keys: list[str], roster: DataFrame) -> DataFrame:
    """Every roster member on every row of ``frame``; members without a bucket get zeros."""
    grid = frame.withColumn("member", each_member(roster))
    j = grid.join(buckets, keys + ["member"], "left")
    return j.select(*keys, "member",
                    F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
                    F.coalesce(F.col("by_country"), F.expr(EMPTY_MAP)).alias("by_country"),
                    F.coalesce(F.col("by_doc_type"), F.expr(EMPTY_MAP)).alias("by_doc_type"),
                    F.coalesce(F.col("reversal_count"), F.lit(0)).cast("long").alias("reversal_count"),
                    F.coalesce(F.col("credit_note_count"), F.lit(0)).cast("long").alias("credit_note_count"))


def member_day_buckets(rows: DataFrame, roster: DataFrame) -> DataFrame:
    keys = ["extraction_date", "channel", "entry_date"]
    fine = _counts(rows, keys + ["member"])
    return _with_zero_grid(_buckets(fine, keys + ["member"]), fine.select(*keys).distinct(), keys, roster)


def member_week_buckets(rows: DataFrame, roster: DataFrame) -> DataFrame:
    keys = ["extraction_date", "channel"]
    fine = _counts(rows, keys + ["member"])
    return _with_zero_grid(_buckets(fine, keys + ["member"]), fine.select(*keys).distinct(), keys, roster)


def week_index(rows: DataFrame) -> DataFrame:
    g = rows.groupBy("extraction_date", "channel", "week_start", "week_end").agg(
        F.count_distinct("entry_date").alias("_days"), F.count(F.lit(1)).alias("rows"))
    return g.select("extraction_date", "channel", "week_start", "week_end",
                    week_label(F.col("week_start"), F.col("week_end")).alias("label"),
                    F.greatest(F.lit(1), F.col("_days")).cast("int").alias("working_days"), "rows")


def member_working_days(ledger: DataFrame, absences: DataFrame, roster: DataFrame,
                        cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    batches = ledger.select("extraction_date", "week_start").withColumn("member", each_member(roster))
    weight = F.when(F.col("type") == cfg.half_day_type, F.lit(0.5)).otherwise(F.lit(1.0)).cast("decimal(5,1)")
    per_week = absences.groupBy("week_start", "member").agg(F.sum(weight).alias("absence_days"))
    j = batches.join(per_week, ["week_start", "member"], "left")
    days = F.coalesce(F.col("absence_days"), F.lit(0)).cast("decimal(5,1)")
    return j.select("extraction_date", "member", days.alias("absence_days"),
                    F.greatest(F.lit(1).cast("decimal(5,1)"), (F.lit(cfg.workweek_days) - days))
                    .cast("decimal(5,1)").alias("working_days"))


# Credit transfer -------------------------------------------------------------

_LONG_SCHEMA = ("extraction_date date, channel string, level string, entry_date date, member string, "
                "dim string, key string, value long")


_LONG_COLUMNS = [column.split()[0] for column in _LONG_SCHEMA.split(", ")]


def _to_long(day_buckets: DataFrame) -> DataFrame:
    """Day buckets as (dim, key, value) rows: total, country entries and doc-type entries."""
    base = ["extraction_date", "channel", "entry_date", "member"]
    tot = day_buckets.select(*base, F.lit("t").alias("dim"), F.lit("").alias("key"), F.col("total").alias("value"))
    cty = day_buckets.select(*base, F.explode("by_country").alias("key", "value")).withColumn("dim", F.lit("c"))
    doc = day_buckets.select(*base, F.explode("by_doc_type").alias("key", "value")).withColumn("dim", F.lit("d"))
    return tot.unionByName(cty.select(*base, "dim", "key", "value")).unionByName(doc.select(*base, "dim", "key", "value"))


#: Order in which overrides of a slice apply.
_OVERRIDE_ORDER = ["week_start", "date", "work_type", "from_member", "to_member", "override_id"]


def _transfer_slice(key: tuple, buckets: pd.DataFrame, overrides: pd.DataFrame) -> pd.DataFrame:
    """Move credited counts inside one slice.

    Every (member, dimension, value) has one row of counts over the slice's
    dates and one that marks the dates with an entry.  A transfer takes the
    lowest of the rows it touches as what each date can give, adds these up in
    the order in which dates are asked, and cuts the sum at the request.
    What no date can give moves in the week only.
    """
    if buckets.empty:
        return buckets.assign(level="").reindex(columns=_LONG_COLUMNS)
    dates = np.sort(buckets["entry_date"].unique())
    counts = defaultdict(lambda: np.zeros(len(dates), np.int64))
    entered = defaultdict(lambda: np.zeros(len(dates), bool))
    week_only = defaultdict(int)
    handed_over = []
    for cell, rows in buckets.groupby(["member", "dim", "key"]):
        at = np.searchsorted(dates, rows["entry_date"])
        counts[cell][at], entered[cell][at] = rows["value"], True
    for o in overrides.sort_values(_OVERRIDE_ORDER).itertuples(index=False):
        values = [("t", ""), *((dim, v) for dim, v in (("c", o.country), ("d", o.document_type)) if v)]
        giver, taker = ([(member, *v) for v in values] for member in (o.from_member, o.to_member))
        request = min(o.count, *(counts[c].sum() + week_only.get(c, 0) for c in giver))
        if request <= 0:
            continue
        first = np.searchsorted(dates, o.date)
        asked = np.concatenate((np.arange(first, len(dates)), np.arange(first)[::-1]))
        can_give = np.maximum(0, np.min([counts[c] for c in giver], axis=0))[asked]
        moved = np.zeros(len(dates), np.int64)
        moved[asked] = np.diff(np.minimum(np.cumsum(can_give), request), prepend=0)
        for given, taken in zip(giver, taker):
            counts[given] = counts[given] - moved
            counts[taken] = counts[taken] + moved
            entered[taken] = entered[taken] | (moved > 0)
            if not moved.any():
                week_only[given] -= request
                week_only[taken] += request
        handed_over.append((*key, "handover", None, o.from_member, "t", o.to_member, moved.sum() or request))
    result = [(*key, "week", None, *cell, counts[cell].sum() + week_only.get(cell, 0))
              for cell in counts if entered[cell].any() or cell in week_only]
    result += [(*key, "day", dates[at], *cell, counts[cell][at]) for cell in counts for at in np.flatnonzero(entered[cell])]
    return pd.DataFrame(result + handed_over, columns=_LONG_COLUMNS)


def _from_long(long: DataFrame, keys: list[str]) -> DataFrame:
    return long.groupBy(*keys).agg(
        F.sum(F.when(F.col("dim") == "t", F.col("value"))).cast("long").alias("total"),
        F.coalesce(F.map_from_entries(F.collect_list(F.when(F.col("dim") == "c", F.struct("key", "value")))),
                   F.expr(EMPTY_MAP)).alias("by_country"),
        F.coalesce(F.map_from_entries(F.collect_list(F.when(F.col("dim") == "d", F.struct("key", "value")))),
                   F.expr(EMPTY_MAP)).alias("by_doc_type"))


def credit_transfer(day_buckets: DataFrame, week_buckets: DataFrame, index: DataFrame, overrides: DataFrame,
                    roster: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(weekly buckets, day buckets, credits per pair of members) after applying live credit overrides to each slice.

    Overrides count only between members of the roster.
    """
    slices = index.select("extraction_date", "channel", "week_start")
    named = lambda c: F.when(F.trim(c) != "", F.col(c)).otherwise(F.lit(""))
    doc_type = F.when((F.col("work_type") == "envoy") & (F.coalesce(named("document_type"), F.lit("")) == ""),
                      F.lit(cfg.portal_type)).otherwise(named("document_type"))
    ovr = overrides.where(F.col("count") > 0).select(
        "override_id", F.col("week_start").alias("o_week_start"), "date", "work_type", "from_member", "to_member", "count",
        F.coalesce(named("country"), F.lit("")).alias("country"), F.coalesce(doc_type, F.lit("")).alias("document_type"))
    for side in ("from_member", "to_member"):
        ovr = ovr.join(roster.select(F.col("member").alias(side)), side, "left_semi")
    per_slice = slices.join(ovr, (F.col("week_start") == F.col("o_week_start"))
                            & (F.col("channel") == F.col("work_type"))).select(
        "extraction_date", "channel", "week_start", "date", "work_type", "from_member", "to_member", "count",
        "override_id", "country", "document_type")
    touched = per_slice.select("extraction_date", "channel").distinct()
    day_in = day_buckets.join(touched, ["extraction_date", "channel"], "left_semi")
    long = _to_long(day_in.where((F.col("total") != 0) | (F.size("by_country") > 0) | (F.size("by_doc_type") > 0)))
    # Fresh column references on both sides: they share lineage with the index.
    long = long.select(*[F.col(c).alias(c) for c in long.columns])
    per_slice = per_slice.select(*[F.col(c).alias(c) for c in per_slice.columns])
    moved = cut_lineage(long.groupBy("extraction_date", "channel")
                        .cogroup(per_slice.groupBy("extraction_date", "channel"))
                        .applyInPandas(_transfer_slice, _LONG_SCHEMA))
    flags_w = week_buckets.select("extraction_date", "channel", "member", "reversal_count", "credit_note_count")
    flags_d = day_buckets.select("extraction_date", "channel", "entry_date", "member", "reversal_count", "credit_note_count")
    wk = _from_long(moved.where(F.col("level") == "week"), ["extraction_date", "channel", "member"])
    dy = _from_long(moved.where(F.col("level") == "day"), ["extraction_date", "channel", "entry_date", "member"])
    cols = ["total", "by_country", "by_doc_type"]

    def merge(before: DataFrame, after: DataFrame, keys: list[str], flags: DataFrame) -> DataFrame:
        untouched = before.join(touched, ["extraction_date", "channel"], "left_anti")
        changed_slices = before.join(touched, ["extraction_date", "channel"], "left_semi").select(*keys)
        upd = changed_slices.join(after, keys, "left").select(
            *keys, F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
            F.coalesce(F.col("by_country"), F.expr(EMPTY_MAP)).alias("by_country"),
            F.coalesce(F.col("by_doc_type"), F.expr(EMPTY_MAP)).alias("by_doc_type")).join(flags, keys, "left")
        return untouched.unionByName(upd.select(*untouched.columns))

    week_keys = ["extraction_date", "channel", "member"]
    day_keys = ["extraction_date", "channel", "entry_date", "member"]
    pairs = moved.where(F.col("level") == "handover").groupBy(
        "extraction_date", "channel", F.col("member").alias("from_member"), F.col("key").alias("to_member")).agg(
        F.sum("value").alias("credited"))
    return merge(week_buckets, wk, week_keys, flags_w), merge(day_buckets, dy, day_keys, flags_d), pairs


def work_handover(invoices: DataFrame, credits: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Invoices moved between two members by reassignment rules and by credit overrides."""
    keys = ["extraction_date", "channel", "from_member", "to_member"]
    ruled = invoices.where(F.col("original_team_member") != F.col("team_member")).groupBy(
        "extraction_date", channel_of(F.col("is_csv"), cfg).alias("channel"),
        F.col("original_team_member").alias("from_member"), F.col("team_member").alias("to_member")).agg(
        F.count(F.lit(1)).alias("reassigned"))
    both = ruled.withColumn("credited", F.lit(0)).unionByName(credits.withColumn("reassigned", F.lit(0)))
    return both.groupBy(*keys).agg(F.sum("reassigned").alias("reassigned"), F.sum("credited").alias("credited"))


def trend_cube(credited: DataFrame, index: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    names = [n for _, n in cfg.channels]
    totals = credited.groupBy("extraction_date", "member").pivot("channel", names).agg(F.first("total"))
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("channel"))
    wd = index.groupBy("extraction_date").agg(F.min_by("working_days", order).alias("working_days"))
    return (totals.join(wd, "extraction_date")
            .select("extraction_date", "member", *[F.col(n).cast("long").alias(f"{n}_total") for n in names],
                    F.col("working_days").cast("int"))
            .orderBy(F.col("extraction_date").desc(), "member"))


def filter_domains(credited: DataFrame) -> DataFrame:
    c = credited.select(F.explode(F.map_keys("by_country")).alias("value")).distinct().withColumn("domain", F.lit("country"))
    d = credited.select(F.explode(F.map_keys("by_doc_type")).alias("value")).distinct().withColumn("domain", F.lit("document_type"))
    both = c.unionByName(d)
    w = Window.partitionBy("domain").orderBy(F.col("value").cast("binary"))
    return both.withColumn("position", F.row_number().over(w)).select("domain", "value", "position")


def control_totals(index: DataFrame, credited: DataFrame, detail: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    names = [n for _, n in cfg.channels]
    frame = credited.sparkSession.createDataFrame([(n,) for n in names], "channel string")
    weeks = index.groupBy("channel").agg(F.count(F.lit(1)).alias("weeks"))
    inv = credited.groupBy("channel").agg(F.sum("total").alias("invoices"))
    per = (frame.join(weeks, "channel", "left").join(inv, "channel", "left")
           .select("channel", F.coalesce("weeks", F.lit(0)).cast("long").alias("weeks"),
                   F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
                   F.lit(None).cast("decimal(20,2)").alias("amount")))
    det = detail.agg(F.count_distinct("extraction_date").alias("weeks"), F.count(F.lit(1)).alias("invoices"),
                     F.round(F.sum("amount"), 2).cast("decimal(20,2)").alias("amount"))
    return per.unionByName(det.select(F.lit("detail").alias("channel"), F.col("weeks").cast("long"),
                                      F.col("invoices").cast("long"), "amount"))


def week_tiers(index: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    w = Window.partitionBy("channel").orderBy(F.col("week_start").desc(), F.col("extraction_date").desc())
    return index.withColumn("position", F.row_number().over(w)).select(
        "extraction_date", "channel", "week_start", "position",
        F.when(F.col("position") <= cfg.core_weeks, F.lit("core")).otherwise(F.lit("historical")).alias("tier"))


def member_rank(weekly: DataFrame) -> DataFrame:
    r = weekly.select("extraction_date", "team_member", "total").withColumn(
        "rank", F.rank().over(Window.partitionBy("extraction_date").orderBy(F.col("total").desc())))
    prev = F.lag("rank").over(Window.partitionBy("team_member").orderBy("extraction_date"))
    return r.withColumn("previous_rank", prev).select(
        "extraction_date", "team_member", "total", F.col("rank").cast("int"),
        F.col("previous_rank").cast("int"), (F.col("previous_rank") - F.col("rank")).cast("int").alias("movement"))


def week_over_week(weekly: DataFrame) -> DataFrame:
    prev = F.lag("total").over(Window.partitionBy("team_member").orderBy("extraction_date"))
    r = weekly.select("extraction_date", "team_member", "total").withColumn("previous_total", prev)
    change = F.col("total") - F.col("previous_total")
    return r.select("extraction_date", "team_member", "total", "previous_total", change.alias("change"),
                    F.when(F.col("previous_total") != 0, F.lit(100.0) * change / F.col("previous_total")).alias("pct_change"),
                    F.when(change > 0, F.lit("up")).when(change < 0, F.lit("down"))
                    .when(change == 0, F.lit("same")).alias("direction"))


def target_attainment(credited: DataFrame, roster: DataFrame, working: DataFrame) -> DataFrame:
    batches = credited.select("extraction_date").distinct()
    active = roster.where(F.col("is_active")).select("member", "daily_target")
    per = credited.groupBy("extraction_date", "member").agg(F.sum("total").alias("credited"))
    grid = batches.withColumn("member", each_member(active))
    j = (grid.join(active, "member").join(per, ["extraction_date", "member"], "left")
         .join(working, ["extraction_date", "member"], "left"))
    credited_c = F.coalesce(F.col("credited"), F.lit(0)).cast("long")
    return j.select("extraction_date", "member", credited_c.alias("credited"), F.col("daily_target").alias("target"),
                    "working_days",
                    (credited_c / (F.col("daily_target") * F.col("working_days").cast("double"))).alias("attainment"))
