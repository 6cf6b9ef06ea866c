"""Mailbox SLA tables from snapshot files, and the weekly SLA report.

Snapshot files are routed to one of six lists by name.  Every list has a
declarative field spec (output column, kind, header aliases, required);
one ``select`` per list compiles it.  A file with any bad row is rejected
as a whole; per (mailbox, list) the valid file with the greatest name
replaces the table.  Report figures are grouped aggregates over the
normalised tables; only the capped lists use an ordered limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apledger.config import DEFAULT_CONFIG, PipelineConfig
from apledger.functions.cleaning import int_part, strip_text
from apledger.functions.dates import monday_week_start, parse_snapshot_time, snapshot_time_text
from apledger.functions.jsontext import hash_key, json_object
from apledger.session import cut_lineage

# Lists in the order file names are matched against them.
LIST_NAMES = ("SLA_Folder_Summary_FAST", "SLA_Folder_Summary_Daily_History", "SLA_Weekly_Owner_Summary",
              "SLA_Email_Tracker", "SLA_Action_Log", "SLA_Folder_Audit_State")
TABLE_OF_LIST = {
    "SLA_Email_Tracker": "sla_email_table",
    "SLA_Action_Log": "sla_action_table",
    "SLA_Weekly_Owner_Summary": "sla_weekly_owner_table",
    "SLA_Folder_Summary_Daily_History": "sla_folder_daily_table",
    "SLA_Folder_Summary_FAST": "sla_folder_summary_table",
    "SLA_Folder_Audit_State": "sla_folder_audit_table",
}
SOURCE_UPDATED_ALIASES = ("source_updated_at", "Modified", "Updated", "Snapshot_At", "Snapshot At", "Last_Audit_At")


def normalise_header(c: Column) -> Column:
    """Lower-case letters and digits only, so 'Received At' and 'Received_At' agree."""
    return F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "")


def clean_text(c: Column) -> Column:
    """Trimmed text; null and the words nan, nat, none in any case become blank."""
    t = F.coalesce(strip_text(c), F.lit(""))
    return F.when(F.lower(t).isin("nan", "nat", "none"), F.lit("")).otherwise(t)


@dataclass(frozen=True)
class Field:
    name: str
    kind: str            # text, time, date, count
    aliases: tuple[str, ...]
    required: bool = False


EMAIL_FIELDS = (
    Field("received_at", "time", ("Received_At", "Received At"), True),
    Field("sender_email", "text", ("Sender_Email", "Sender Email", "From", "From Email")),
    Field("sender_name", "text", ("Sender_Name", "Sender Name", "From Name")),
    Field("subject", "text", ("Subject", "Email_Subject", "Email Subject")),
    Field("owner", "text", ("Owner", "Owner_Display", "Assigned_To", "Assigned To")),
    Field("folder_path", "text", ("Folder_Path", "Folder Path")),
    Field("sla_status", "text", ("SLA_Status", "SLA Status", "Status")),
    Field("given_email_key", "text", ("Email_Key", "Email Key", "Item/Email_Key", "Item Email Key")),
)
ACTION_FIELDS = (
    Field("received_at", "time", ("Received_At", "Received At"), True),
    Field("actioned_at", "time", ("Actioned_At", "Actioned At"), True),
    Field("sender_email", "text", ("Sender_Email", "Sender Email", "From", "From Email")),
    Field("sender_name", "text", ("Sender_Name", "Sender Name", "From Name")),
    Field("subject", "text", ("Subject", "Email_Subject", "Email Subject")),
    Field("owner", "text", ("Owner", "Owner_Display", "Actioned_By", "Actioned By")),
    Field("action", "text", ("Action", "Action_Detection_Method", "Action_Type", "Action Type")),
    Field("folder_path", "text", ("Folder_Path", "Folder Path")),
    Field("given_email_key", "text", ("Email_Key", "Email Key", "Item/Email_Key", "Item Email Key")),
    Field("given_action_key", "text", ("Action_Key", "Action Key")),
)
WEEKLY_FIELDS = (
    Field("owner", "text", ("Owner", "Owner_Display"), True),
    Field("week_start", "date", ("Week_Start", "Week Start", "Week_Start_Date"), True),
    Field("week_end", "date", ("Week_End", "Week End", "Week_End_Date"), True),
    Field("open_count", "count", ("Open_Count", "Open Count", "Latest_Email_Count")),
    Field("folder_count", "count", ("Folder_Count", "Folder Count")),
    Field("start_count", "count", ("Start_Of_Week_Email_Count", "Start Count")),
    Field("net_change", "count", ("Net_Change_This_Week", "Net Change")),
    Field("start_unread_count", "count", ("Start_Of_Week_Unread_Count", "Start Unread Count")),
    Field("unread_count", "count", ("Latest_Unread_Count", "Unread Count")),
    Field("net_unread_change", "count", ("Net_Unread_Change_This_Week", "Net Unread Change")),
    Field("last_snapshot_at", "time", ("Last_Snapshot_At", "Snapshot_At")),
    Field("weekly_status", "text", ("Weekly_Status", "Status")),
)
DAILY_FIELDS = (
    Field("folder_path", "text", ("Folder_Path", "Folder Path", "Folder"), True),
    Field("snapshot_date", "date", ("Snapshot_Date", "Snapshot Date", "Date"), True),
    Field("owner", "text", ("Owner", "Owner_Display")),
    Field("open_count", "count", ("Open_Count", "Open Count", "Email_Count")),
    Field("unread_count", "count", ("Unread_Count", "Unread Count", "Unread_Email_Count")),
    Field("net_change", "count", ("Net_Change", "Net Change", "Net_Change_Since_Last_Run")),
)
FAST_FIELDS = (
    Field("folder_path", "text", ("Folder_Path", "Folder Path", "Folder"), True),
    Field("owner", "text", ("Owner", "Owner_Display")),
    Field("open_count", "count", ("Open_Count", "Open Count", "Email_Count", "TotalItemCount", "totalItemCount")),
    Field("unread_count", "count", ("Unread_Count", "Unread Count", "Unread_Email_Count", "UnreadItemCount",
                                    "unreadItemCount")),
    Field("oldest_received_at", "time", ("Oldest_Received_At", "Oldest Received At", "Oldest_Email_Received")),
)
AUDIT_FIELDS = (
    Field("folder_path", "text", ("Folder_Path", "Folder Path", "Folder"), True),
    Field("last_seen_at", "time", ("Last_Seen_At", "Last Seen At", "Last_Audit_At", "Last_Success_At")),
    Field("oldest_received_at", "time", ("Oldest_Received_At", "Oldest Received At", "Oldest_Email_Received")),
    Field("open_count", "count", ("Open_Count", "Open Count", "Open_Email_Count_Last_Run")),
)
FIELDS_OF_LIST = {
    "SLA_Email_Tracker": EMAIL_FIELDS, "SLA_Action_Log": ACTION_FIELDS, "SLA_Weekly_Owner_Summary": WEEKLY_FIELDS,
    "SLA_Folder_Summary_Daily_History": DAILY_FIELDS, "SLA_Folder_Summary_FAST": FAST_FIELDS,
    "SLA_Folder_Audit_State": AUDIT_FIELDS,
}


def _normalise_alias(a: str) -> str:
    return "".join(ch for ch in a.lower() if ch.isascii() and ch.isalnum())


def route(snapshot_rows: DataFrame) -> DataFrame:
    """Add mailbox and list to each snapshot row (list null when the name matches none)."""
    base = F.regexp_replace(F.regexp_extract(F.col("file_name"), r"[^/]*$", 0), r"\.[^.]*$", "")
    norm = normalise_header(base)
    lst = None
    for name in LIST_NAMES:
        cond = norm.contains(_normalise_alias(name))
        lst = F.when(cond, F.lit(name)) if lst is None else lst.when(cond, F.lit(name))
    return snapshot_rows.withColumn("mailbox", F.substring_index(F.col("file_name"), "/", 1)) \
        .withColumn("list_name", lst)


def with_headers(routed: DataFrame) -> DataFrame:
    """Add the normalised headers of each row and their values, last header first."""
    fields = F.reverse("fields")
    return routed.where(F.col("list_name").isNotNull()).select(
        "file_name", "mailbox", "list_name", "row_no", "file_modified_at",
        F.transform(fields, lambda f: normalise_header(f["name"])).alias("headers"),
        F.transform(fields, lambda f: F.coalesce(f["value"], F.lit(""))).alias("values"))


def header_value(aliases: tuple[str, ...]) -> Column:
    """The value under the first alias that a row has, even if blank; the last of equal headers counts.

    Null if the row has none of them.
    """
    known = F.array(*[F.lit(a) for a in dict.fromkeys(map(_normalise_alias, aliases))])
    present = F.get(F.filter(known, lambda a: F.array_contains("headers", a)), F.lit(0))
    return F.get("values", F.array_position("headers", present).cast("int") - 1)


def _typed(field: Field) -> tuple[Column]:
    """Typed value of one field of a wide row: text, count (blank is 0) or parsed time."""
    raw = clean_text(F.col(field.name))
    if field.kind == "text":
        return (raw,)
    if field.kind == "count":
        return (F.when(raw == "", F.lit(0).cast("long")).otherwise(int_part(raw)),)
    return (F.when(raw != "", parse_snapshot_time(raw)),)


def normalise_list(values: DataFrame, list_name: str) -> DataFrame:
    """Typed rows of one list with a per-row error (null when the row is valid)."""
    fields = FIELDS_OF_LIST[list_name]
    r = values.where(F.col("list_name") == list_name).select(
        "file_name", "mailbox", "row_no", "file_modified_at", *[header_value(f.aliases).alias(f.name) for f in fields],
        header_value(SOURCE_UPDATED_ALIASES).alias("source_updated_at"))
    first = [_typed(f)[0].alias(f.name) for f in fields]
    upd_raw = clean_text(F.col("source_updated_at"))
    first.append(F.when(upd_raw != "", parse_snapshot_time(upd_raw)).alias("_upd"))
    typed = r.select("file_name", "mailbox", "row_no", "file_modified_at", "source_updated_at", *first,
                     *[F.col(f.name).alias(f"_raw_{f.name}") for f in fields if f.kind in ("time", "date")])
    checks = []
    for f in fields:
        raw = clean_text(F.col(f"_raw_{f.name}")) if f.kind in ("time", "date") else None
        if f.kind == "text":
            checks.append(F.when(F.col(f.name) == "", F.lit(f"{f.aliases[0]} is required")) if f.required else None)
        elif f.kind == "count":
            checks.append(F.when(F.col(f.name).isNull(), F.lit(f"{f.aliases[0]} is not a number")))
        else:
            checks.append(F.when(raw == "", F.lit(f"{f.aliases[0]} is required")) if f.required else None)
            checks.append(F.when((raw != "") & F.col(f.name).isNull(), F.lit(f"{f.aliases[0]} is not a time")))
    upd_raw = clean_text(F.col("source_updated_at"))
    checks.append(F.when((upd_raw != "") & F.col("_upd").isNull(), F.lit("source_updated_at is not a time")))
    error = F.coalesce(*[c for c in checks if c is not None])
    out = typed.select("file_name", "mailbox", "row_no",
                       *[(F.to_date(F.col(f.name).getField("ts")) if f.kind == "date" else F.col(f.name)).alias(f.name)
                         for f in fields],
                       F.coalesce(F.col("_upd").getField("ts"), F.col("file_modified_at")).alias("source_updated_at"),
                       error.alias("_error"))
    return out


def supplier_key(sender_email: Column, sender_name: Column, subject: Column) -> Column:
    """Domain of the address, else a slug of name and subject, else a short hash."""
    e = F.lower(sender_email)
    domain = F.regexp_replace(F.substring_index(e, "@", -1), r"^[ .]+|[ .]+$", "")
    by_domain = F.when(e.contains("@") & (domain != ""), domain)
    joined = F.concat_ws(" ", F.when(sender_name != "", sender_name), F.when(subject != "", subject))
    slug = F.regexp_replace(F.regexp_replace(F.lower(joined), r"[^a-z0-9]+", "-"), r"^-+|-+$", "")
    by_slug = F.when(slug != "", F.concat(F.lit("name-subject:"), F.substring(slug, 1, 60)))
    hashed = hash_key("unknown:", F.concat_ws("|", e, sender_name, subject), 16)
    return F.coalesce(by_domain, by_slug, hashed)


def _email_key(df: DataFrame) -> Column:
    received_text = snapshot_time_text(F.col("received_at.ts"), F.col("received_at.zoned"))
    ident = json_object({"received_at": received_text, "sender_email": F.col("sender_email"),
                         "subject": F.col("subject")})
    return F.when(F.col("given_email_key") != "", F.col("given_email_key")).otherwise(hash_key("email_", ident, 24))


def snapshot_files(snapshot_rows: DataFrame, materialise=cut_lineage) -> dict[str, DataFrame]:
    """Per-file status (valid, rejected, skipped) and the normalised rows of every valid file.

    Rows keep their file name; within a file the last row per key wins.
    Which valid file is applied is decided later, across files.
    """
    routed = route(snapshot_rows)
    values = with_headers(routed)
    # Statuses and tables both read each typed list; materialise each once.
    typed = {name: materialise(normalise_list(values, name)) for name in LIST_NAMES}
    row_errors = None
    for name, df in typed.items():
        part = df.select("file_name", "_error")
        row_errors = part if row_errors is None else row_errors.unionByName(part)
    per_file_err = row_errors.groupBy("file_name").agg(F.min("_error").alias("reason"))
    files = routed.groupBy("file_name", "mailbox", "list_name").agg(F.count(F.lit(1)).alias("rows"))
    files = files.join(per_file_err, "file_name", "left")
    valid = F.col("list_name").isNotNull() & F.col("reason").isNull()
    status = (F.when(F.col("list_name").isNull(), F.lit("skipped"))
              .when(~valid, F.lit("rejected")).otherwise(F.lit("valid")))
    statuses = files.select("file_name", "mailbox", "list_name", status.alias("status"), "rows",
                            F.when(F.col("list_name").isNotNull() & ~valid, F.col("reason")).alias("reason"))
    good = statuses.where(F.col("status") == "valid").select("file_name")
    out = {"status": statuses}
    for name, df in typed.items():
        out[TABLE_OF_LIST[name]] = df.join(good, "file_name", "left_semi").drop("_error")
    out.update(_finish_tables(out))
    return out


#: Tables without which a store cannot give a report.
REPORT_TABLES = ("sla_email_table", "sla_action_table")


def source_fallback(store_rows: DataFrame) -> DataFrame:
    """Per site, the store that its SLA report reads, and the rows found there.

    The mirror serves only where the primary lacks a table of the report and
    the mirror has them all and any rows.  Other sites without tables get zeros.
    A row with ``row_no`` 0 stands for the table itself.
    """
    content = F.col("row_no") > 0
    names = ("sla_email_table", "sla_action_table", "sla_weekly_owner_table", "sla_folder_daily_table")
    stores = store_rows.groupBy("site", "store").agg(
        *[F.bool_or(F.col("table_name") == t).alias(f"_{t}") for t in REPORT_TABLES],
        *[F.count_if(content & (F.col("table_name") == t)).alias(t) for t in names])
    complete = F.col(f"_{REPORT_TABLES[0]}") & F.col(f"_{REPORT_TABLES[1]}")
    filled = F.greatest(*names) > 0
    primary = F.max(F.when(complete & (F.col("store") == "primary"), F.struct("store", *names)))
    mirror = F.max(F.when(complete & filled & (F.col("store") == "mirror"), F.struct("store", *names)))
    return stores.groupBy("site").agg(F.coalesce(primary, mirror).alias("x")).select(
        "site", F.coalesce("x.store", F.lit("none")).alias("source"), *[F.coalesce(f"x.{t}", F.lit(0)).alias(t) for t in names])


def backlog_flow(snapshot_rows: DataFrame) -> DataFrame:
    """Per open-mail snapshot: mail that arrived, came back, stayed or was cleared since the one before.

    Snapshots of a mailbox follow each other by file name; files with an
    invalid row are passed over.
    """
    rows = cut_lineage(normalise_list(with_headers(route(snapshot_rows)), "SLA_Email_Tracker"))
    rejected = rows.where(F.col("_error").isNotNull()).select("file_name").distinct()
    emails = (rows.join(rejected, "file_name", "left_anti").withColumn("email_key", _email_key(rows))
              .select("mailbox", "file_name", "email_key").distinct())
    by_mailbox = Window.partitionBy("mailbox").orderBy("file_name")
    files = emails.select("mailbox", "file_name").distinct().select(
        "*", F.row_number().over(by_mailbox).alias("no"), F.lag("file_name").over(by_mailbox).alias("previous_file"))
    last_seen = F.lag("no").over(Window.partitionBy("mailbox", "email_key").orderBy("no"))
    seen = emails.join(files, ["mailbox", "file_name"]).withColumn("last_seen", last_seen)
    carried = F.coalesce(F.col("last_seen") == F.col("no") - 1, F.lit(False))
    flow = seen.groupBy("mailbox", "file_name", "previous_file").agg(
        F.count(F.lit(1)).alias("open"), F.count_if(~carried).alias("arrived"),
        F.count_if(~carried & F.col("last_seen").isNotNull()).alias("returned"), F.count_if(carried).alias("carried"))
    return flow.withColumn("cleared", F.coalesce(F.lag("open").over(by_mailbox) - F.col("carried"), F.lit(0)))


def applied_status(st: DataFrame) -> DataFrame:
    """Tell the valid file with the greatest name per mailbox and list, which is applied, from those it supersedes."""
    latest = F.max(F.when(F.col("status") == "valid", F.col("file_name"))).over(Window.partitionBy("mailbox", "list_name"))
    status = (F.when(F.col("status") != "valid", F.col("status"))
              .when(F.col("file_name") == latest, F.lit("applied")).otherwise(F.lit("superseded")))
    return st.withColumn("status", status)


def apply_latest(files: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per (mailbox, list) the valid file with the greatest name replaces the table."""
    statuses = applied_status(files["status"])
    applied = statuses.where(F.col("status") == "applied").select("file_name")
    out = {"status": statuses}
    for name in TABLE_OF_LIST.values():
        out[name] = files[name].join(applied, "file_name", "left_semi").drop("file_name")
    return out


def snapshot_import(snapshot_rows: DataFrame) -> dict[str, DataFrame]:
    """File statuses and the six normalised tables built from the applied files."""
    return apply_latest(snapshot_files(snapshot_rows))


def _last_per_key(df: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Last row (by row_no) per key within each file; the result keeps file_name."""
    key = ["file_name"] + key
    last = df.groupBy(*key).agg(F.max_by(F.struct(*[c for c in cols if c not in key]), F.col("row_no")).alias("x"))
    return last.select(*key, *[F.col(f"x.{c}").alias(c) for c in cols if c not in key])


def _finish_tables(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    email = t["sla_email_table"]
    email = email.withColumn("email_key", _email_key(email)).withColumn(
        "supplier_key", supplier_key(F.col("sender_email"), F.col("sender_name"), F.col("subject")))
    email = email.withColumn("received_at", F.col("received_at.ts"))
    email_cols = ["mailbox", "email_key", "received_at", "sender_email", "sender_name", "subject", "owner",
                  "folder_path", "sla_status", "supplier_key", "source_updated_at"]
    act = t["sla_action_table"]
    act = act.withColumn("email_key", _email_key(act)).withColumn(
        "supplier_key", supplier_key(F.col("sender_email"), F.col("sender_name"), F.col("subject")))
    act_text = snapshot_time_text(F.col("actioned_at.ts"), F.col("actioned_at.zoned"))
    act = act.withColumn("action_key", F.when(F.col("given_action_key") != "", F.col("given_action_key")).otherwise(
        hash_key("action_", F.concat_ws("|", F.col("email_key"), act_text, F.col("action")), 24)))
    act = act.withColumn("received_at", F.col("received_at.ts")).withColumn("actioned_at", F.col("actioned_at.ts"))
    act_cols = ["mailbox", "action_key", "email_key", "received_at", "actioned_at", "sender_email", "sender_name",
                "subject", "owner", "action", "folder_path", "supplier_key", "source_updated_at"]
    weekly = t["sla_weekly_owner_table"].withColumn("last_snapshot_at", F.col("last_snapshot_at.ts"))
    weekly_cols = ["mailbox", "week_start", "owner", "week_end", "open_count", "folder_count", "start_count",
                   "net_change", "start_unread_count", "unread_count", "net_unread_change", "last_snapshot_at",
                   "weekly_status", "source_updated_at"]
    daily_cols = ["mailbox", "snapshot_date", "folder_path", "owner", "open_count", "unread_count", "net_change",
                  "source_updated_at"]
    fast = t["sla_folder_summary_table"].withColumn("oldest_received_at", F.col("oldest_received_at.ts"))
    fast_cols = ["mailbox", "folder_path", "owner", "open_count", "unread_count", "oldest_received_at",
                 "source_updated_at"]
    audit = (t["sla_folder_audit_table"].withColumn("last_seen_at", F.col("last_seen_at.ts"))
             .withColumn("oldest_received_at", F.col("oldest_received_at.ts")))
    audit_cols = ["mailbox", "folder_path", "last_seen_at", "oldest_received_at", "open_count", "source_updated_at"]
    return {
        "sla_email_table": _last_per_key(email.select("file_name", *email_cols, "row_no"), ["mailbox", "email_key"], email_cols),
        "sla_action_table": _last_per_key(act.select("file_name", *act_cols, "row_no"), ["mailbox", "action_key"], act_cols),
        "sla_weekly_owner_table": _last_per_key(weekly.select("file_name", *weekly_cols, "row_no"),
                                                ["mailbox", "week_start", "owner"], weekly_cols),
        "sla_folder_daily_table": _last_per_key(t["sla_folder_daily_table"].select("file_name", *daily_cols, "row_no"),
                                                ["mailbox", "snapshot_date", "folder_path"], daily_cols),
        "sla_folder_summary_table": _last_per_key(fast.select("file_name", *fast_cols, "row_no"), ["mailbox", "folder_path"],
                                                  fast_cols),
        "sla_folder_audit_table": _last_per_key(audit.select("file_name", *audit_cols, "row_no"), ["mailbox", "folder_path"],
                                                audit_cols),
    }


def supplier_keys(email: DataFrame, actions: DataFrame) -> DataFrame:
    triples = email.select("sender_email", "sender_name", "subject").unionByName(
        actions.select("sender_email", "sender_name", "subject")).distinct()
    return triples.withColumn("supplier_key", supplier_key(F.col("sender_email"), F.col("sender_name"), F.col("subject")))


# Report ---------------------------------------------------------------------

def current_week(email: DataFrame, actions: DataFrame, weekly: DataFrame, as_of) -> DataFrame:
    """One row: SLA week bounds and their basis (summary, activity or as_of)."""
    summ = weekly.agg(F.max_by(F.struct("week_start", "week_end"), F.struct("week_start", "week_end")).alias("w"))
    times = email.select(F.col("received_at").alias("t")).unionByName(
        actions.select(F.col("received_at").alias("t"))).unionByName(actions.select(F.col("actioned_at").alias("t")))
    latest = times.agg(F.max("t").alias("t"))
    as_of_date = F.to_date(F.lit(as_of).cast("timestamp"))
    act_monday = monday_week_start(F.to_date(latest.select("t").scalar()))
    as_of_monday = monday_week_start(as_of_date)
    s = summ.select(
        F.coalesce(F.col("w.week_start"), act_monday, as_of_monday).alias("week_start"),
        F.coalesce(F.col("w.week_end"), F.date_add(F.coalesce(act_monday, as_of_monday), 4)).alias("week_end"),
        F.when(F.col("w").isNotNull(), F.lit("summary")).when(act_monday.isNotNull(), F.lit("activity"))
        .otherwise(F.lit("as_of")).alias("basis"))
    return s


def _owner(c: Column) -> Column:
    return F.when(F.coalesce(c, F.lit("")) == "", F.lit("Unassigned")).otherwise(c)


def _in_week(t: Column, start, end) -> Column:
    return (t >= F.lit(start).cast("timestamp")) & (t < F.date_add(F.lit(end), 1).cast("timestamp"))


def _days_hundredths(seconds: Column) -> Column:
    """Seconds as days rounded half up to hundredths; negative durations are 0."""
    d = F.round(seconds.cast("decimal(20,0)") / F.lit(86400).cast("decimal(20,0)"), 2)
    return F.when(seconds < 0, F.lit(0)).otherwise(d).cast("decimal(12,2)")


def _ceiling(part: Column, size: Column) -> Column:
    """How many whole ``size`` cover ``part``; both are positive integers."""
    return F.call_function("div", part + size - F.lit(1), size)


class SlaReport:
    """All report figures for one SLA week over the normalised tables."""

    def __init__(self, tables: dict[str, DataFrame], as_of, cfg: PipelineConfig = DEFAULT_CONFIG):
        self.cfg = cfg
        self.as_of = as_of
        self.email = tables["sla_email_table"].withColumn("owner", _owner(F.col("owner")))
        self.actions = tables["sla_action_table"].withColumn("owner", _owner(F.col("owner")))
        self.weekly = tables["sla_weekly_owner_table"]
        self.week = current_week(self.email, self.actions, self.weekly, as_of)
        w = self.week.first()
        self.start, self.end = w.week_start, w.week_end

    def received(self) -> DataFrame:
        o = self.email.where(_in_week(F.col("received_at"), self.start, self.end)).select(
            "mailbox", "email_key", F.lit(True).alias("o"), F.lit(False).alias("a"))
        a = self.actions.where(_in_week(F.col("received_at"), self.start, self.end)).select(
            "mailbox", "email_key", F.lit(False).alias("o"), F.lit(True).alias("a"))
        return o.unionByName(a).groupBy("mailbox", "email_key").agg(
            F.bool_or("o").alias("in_open"), F.bool_or("a").alias("in_actions"))

    def in_week_actions(self) -> DataFrame:
        return self.actions.where(_in_week(F.col("actioned_at"), self.start, self.end))

    def resolution(self) -> DataFrame:
        last = self.in_week_actions().groupBy("mailbox", "email_key").agg(F.max_by(
            F.struct("action_key", "owner", "actioned_at", "received_at"),
            F.struct("actioned_at", "action_key")).alias("x"))
        secs = F.unix_seconds(F.col("x.actioned_at")) - F.unix_seconds(F.col("x.received_at"))
        return last.select("mailbox", "email_key", F.col("x.action_key").alias("action_key"),
                           F.col("x.owner").alias("owner"), F.col("x.actioned_at").alias("actioned_at"),
                           _days_hundredths(secs).alias("duration_days"))

    def _owners(self) -> DataFrame:
        return self.email.select("owner").unionByName(self.in_week_actions().select("owner")).distinct()

    def kpis(self) -> DataFrame:
        as_of_date = F.to_date(F.lit(self.as_of).cast("timestamp"))
        open_agg = self.email.agg(
            F.count(F.lit(1)).alias("open_emails"),
            F.count_if(F.datediff(as_of_date, F.to_date("received_at")) >= self.cfg.aged_after_days).alias("aged"))
        received = self.received().select(F.count(F.lit(1))).scalar()
        res = self.resolution().agg(F.count(F.lit(1)).alias("n"), F.avg("duration_days").alias("avg"))
        actioned = res.select("n").scalar()
        avg_res = res.select("avg").scalar()
        owners = self._owners().select(F.count(F.lit(1))).scalar()
        net = self.weekly.where(F.col("week_start") == F.lit(self.start)).agg(
            F.count(F.lit(1)).alias("n"), F.sum("net_change").alias("s"))
        gap = received - actioned
        people = F.when((gap > 0) & (actioned > 0),
                        _ceiling(gap * owners, actioned)).otherwise(F.lit(0))
        avg_actioned = F.when(owners > 0, F.round(actioned.cast("decimal(20,0)") / owners.cast("decimal(20,0)"), 2)
                              ).otherwise(F.lit(0))
        return open_agg.select(
            F.lit(self.start).cast("date").alias("week_start"), F.lit(self.end).cast("date").alias("week_end"),
            F.col("open_emails").cast("long"), F.col("aged").cast("long").alias("aged_open_emails"),
            received.cast("long").alias("weekly_received"), actioned.cast("long").alias("weekly_actioned"),
            gap.cast("long").alias("weekly_gap"),
            F.when(net.select("n").scalar() > 0, net.select("s").scalar()).otherwise(gap).cast("long").alias("weekly_net_change"),
            avg_actioned.cast("decimal(12,2)").alias("avg_weekly_actioned_per_owner"),
            F.coalesce(F.round(avg_res, 2), F.lit(0)).cast("decimal(12,2)").alias("avg_resolution_days"),
            people.cast("long").alias("people_needed"))

    def owner_summary(self) -> DataFrame:
        start, end = self.start, self.end
        open_rows = self.email.select("owner", "mailbox", "email_key", "received_at", F.lit(1).alias("is_open"),
                                      F.lit(None).cast("timestamp").alias("actioned_at"))
        acts = self.actions.select("owner", "mailbox", "email_key", "received_at", F.lit(0).alias("is_open"),
                                   "actioned_at")
        both = open_rows.unionByName(acts)
        email_id = F.struct("mailbox", "email_key")
        in_recv = _in_week(F.col("received_at"), start, end)
        in_act = (F.col("is_open") == 0) & _in_week(F.col("actioned_at"), start, end)
        per = both.groupBy("owner").agg(
            F.sum("is_open").cast("long").alias("open"),
            F.count_distinct(F.when(in_recv, email_id)).alias("received"),
            F.count_distinct(F.when(in_act, email_id)).alias("actioned"),
            F.max(F.when(in_act, F.lit(1)).otherwise(F.lit(0))).alias("_has_week_action"))
        per = per.where((F.col("open") > 0) | (F.col("_has_week_action") == 1))
        hist = (self.actions.withColumn("_wk", monday_week_start(F.to_date("actioned_at")))
                .groupBy("owner", "_wk").agg(F.count_distinct(email_id).alias("n"))
                .groupBy("owner").agg(F.sum("n").alias("_hist_n"), F.count(F.lit(1)).alias("_hist_weeks")))
        res = self.resolution().groupBy("owner").agg(F.avg("duration_days").alias("_avg_res"))
        owners = self._owners().select(F.count(F.lit(1))).scalar()
        team_actioned = self.resolution().select(F.count(F.lit(1))).scalar()
        j = per.join(hist, "owner", "left").join(res, "owner", "left")
        # Throughput as an exact fraction num / den.
        num = (F.when(F.col("actioned") > 0, F.col("actioned"))
               .when(F.col("_hist_weeks") > 0, F.col("_hist_n")).otherwise(team_actioned))
        den = (F.when(F.col("actioned") > 0, F.lit(1))
               .when(F.col("_hist_weeks") > 0, F.col("_hist_weeks")).otherwise(owners))
        throughput = F.when(den > 0, F.round(num.cast("decimal(20,0)") / den.cast("decimal(20,0)"), 2)).otherwise(F.lit(0))
        gap = F.col("received") - F.col("actioned")
        people = F.when((gap > 0) & (num > 0) & (den > 0),
                        _ceiling(gap * den, num)).otherwise(F.lit(0))
        return j.select("owner", "open", "received", "actioned", gap.cast("long").alias("gap"),
                        throughput.cast("decimal(12,2)").alias("throughput"),
                        F.coalesce(F.round("_avg_res", 2), F.lit(0)).cast("decimal(12,2)").alias("avg_resolution_days"),
                        people.cast("long").alias("people_needed")) \
            .orderBy(F.col("open").desc(), F.col("gap").desc(), "owner")

    def supplier_summary(self) -> DataFrame:
        start, end = self.start, self.end
        sup = F.when(F.coalesce(F.col("supplier_key"), F.lit("")) == "", F.lit("unknown")).otherwise(F.col("supplier_key"))
        open_rows = self.email.select(sup.alias("supplier_key"), "owner", "mailbox", "email_key", "received_at",
                                      F.lit(1).alias("is_open"), F.lit(None).cast("timestamp").alias("actioned_at"))
        acts = self.actions.select(sup.alias("supplier_key"), "owner", "mailbox", "email_key", "received_at",
                                   F.lit(0).alias("is_open"), "actioned_at")
        recv_keys = self.received().select("mailbox", "email_key", F.lit(True).alias("_recv_email"))
        both = open_rows.unionByName(acts).join(recv_keys, ["mailbox", "email_key"], "left")
        email_id = F.struct("mailbox", "email_key")
        in_recv = _in_week(F.col("received_at"), start, end)
        in_act = (F.col("is_open") == 0) & _in_week(F.col("actioned_at"), start, end)
        keep = (F.col("is_open") == 1) | in_act | ((F.col("is_open") == 0) & F.coalesce(F.col("_recv_email"), F.lit(False)))
        per = both.where(keep).groupBy("supplier_key", "owner").agg(
            F.sum("is_open").cast("long").alias("open"),
            F.count_distinct(F.when(in_recv, email_id)).alias("received"),
            F.count_distinct(F.when(in_act, email_id)).alias("actioned"))
        return per.orderBy(F.col("actioned").desc(), F.col("open").desc(), "supplier_key", "owner")

    def open_emails(self) -> DataFrame:
        as_of_date = F.to_date(F.lit(self.as_of).cast("timestamp"))
        top = self.email.orderBy("received_at", "mailbox", "email_key").limit(self.cfg.sla_open_cap)
        w = Window.orderBy("received_at", "mailbox", "email_key")
        return top.select(F.row_number().over(w).alias("position"), "mailbox", "email_key", "received_at", "owner",
                          "folder_path", "sender_email", "subject", "supplier_key", "sla_status",
                          F.greatest(F.lit(0), F.datediff(as_of_date, F.to_date("received_at"))).alias("age_days"))

    def recent_actions(self) -> DataFrame:
        order = [F.col("actioned_at").desc(), F.col("mailbox"), F.col("action_key")]
        top = self.actions.orderBy(*order).limit(self.cfg.sla_actions_cap)
        secs = F.unix_seconds("actioned_at") - F.unix_seconds("received_at")
        return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "mailbox", "action_key",
                          "email_key", "received_at", "actioned_at", "owner", "action", "supplier_key",
                          _days_hundredths(secs).alias("time_to_action_days"))


def weekly_owner_recent(weekly: DataFrame, cap: int) -> DataFrame:
    order = [F.col("week_start").desc(), F.col("owner"), F.col("mailbox")]
    top = weekly.orderBy(*order).limit(cap)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "mailbox", "week_start", "week_end",
                      "owner", "open_count", "start_count", "net_change", "unread_count", "weekly_status")


def daily_history_recent(daily: DataFrame, cap: int) -> DataFrame:
    order = [F.col("snapshot_date").desc(), F.col("folder_path"), F.col("mailbox")]
    top = daily.orderBy(*order).limit(cap)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "mailbox", "snapshot_date",
                      "folder_path", "owner", "open_count", "unread_count", "net_change")


def freshness(tables: dict[str, DataFrame]) -> DataFrame:
    parts = None
    for name in TABLE_OF_LIST.values():
        p = tables[name].agg(F.max("source_updated_at").alias("latest_source_updated_at")).select(
            F.lit(name).alias("table_name"), "latest_source_updated_at")
        parts = p if parts is None else parts.unionByName(p)
    total = parts.agg(F.max("latest_source_updated_at").alias("latest_source_updated_at")).select(
        F.lit("all").alias("table_name"), "latest_source_updated_at")
    return parts.unionByName(total)
