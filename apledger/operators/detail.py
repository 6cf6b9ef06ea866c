"""Invoice detail filters, paging and CSV export."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apledger.session import stored


def detail_order() -> list:
    """Newest entry date first, then member, with the row key making the order total."""
    return [F.col("entry_date").desc_nulls_last(), F.col("team_member").asc_nulls_first(),
            F.col("file_path"), F.col("source_row")]


FILTER_COLUMNS = ("file_path", "source_row", "extraction_date", "entry_date", "team_member", "country",
                  "document_type", "is_csv", "amount")


def dashboard_filter(detail: DataFrame, channels=(2,), date_from=dt.date(2026, 1, 1), date_to=None,
                     members=None, countries=None, document_types=None) -> DataFrame:
    """Detail rows passing every given filter; ``None`` means no filter on that field."""
    cond = F.lit(True)
    if channels is not None:
        cond = cond & F.col("is_csv").isin(list(channels))
    if date_from is not None:
        cond = cond & F.coalesce(F.col("entry_date") >= F.lit(date_from), F.lit(False))
    if date_to is not None:
        cond = cond & F.coalesce(F.col("entry_date") <= F.lit(date_to), F.lit(False))
    for col, values in (("team_member", members), ("country", countries), ("document_type", document_types)):
        if values is not None:
            cond = cond & F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    return detail.where(cond).select(*FILTER_COLUMNS).orderBy(*detail_order())


SEARCHED_COLUMNS = ("vendor_name", "document_number", "reference", "team_member")


def ordered_detail(detail: DataFrame) -> DataFrame:
    """Store the detail for paging, each file holding one ``range`` of its order.

    Sort once, then read any number of pages: a filter on ``range`` skips all
    other files.
    """
    ranges = int(detail.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = dict.fromkeys(["file_path", "source_row", "entry_date", *SEARCHED_COLUMNS])
    rows = detail.select(*columns).repartitionByRange(ranges, *detail_order())
    return stored(rows.withColumn("range", F.spark_partition_id()), "ordered-detail")


def detail_page(ordered: DataFrame, search: str = "gmbh", page: int = 2, page_size: int = 50) -> DataFrame:
    """One page of the detail after a case-insensitive text search; positions count kept rows.

    ``ordered`` comes from :func:`ordered_detail`.  Matches are counted per
    range, and only the ranges that the page lies in are sorted.
    """
    kept = ordered
    if search and search.strip():
        found = [F.coalesce(F.contains(F.lower(c), F.lit(search.lower())), F.lit(False)) for c in SEARCHED_COLUMNS]
        kept = ordered.where(reduce(or_, found))
    counts = kept.groupBy("range").agg(F.count(F.lit(1)).alias("matches"))
    ends = stored(counts.withColumn("end", F.sum("matches").over(Window.orderBy("range"))), "page-ranges")
    skipped = (page - 1) * page_size
    # Each of these ranges has a row on the page, so there are at most page_size of them.
    on_page = [r[0] for r in ends.where((F.col("end") > skipped) & (F.col("end") - F.col("matches") < skipped + page_size)).select("range").collect()]
    place = F.row_number().over(Window.partitionBy("range").orderBy(*detail_order()))
    total = ends.select(F.max("end")).scalar()
    return (kept.where(F.col("range").isin(on_page)).withColumn("place", place).join(ends, "range")
            .withColumn("position", F.col("end") - F.col("matches") + F.col("place"))
            .where(F.col("position").between(skipped + 1, skipped + page_size))
            .select("position", "file_path", "source_row", "entry_date", "team_member", "vendor_name", "reference",
                    total.alias("total_matches")).orderBy("position"))


CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; quoted where needed so commas, quotes and line breaks survive."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
