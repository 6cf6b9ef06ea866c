"""Cleaning of raw text cells into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_text(c: Column) -> Column:
    """Remove Unicode white space at both ends.

    Most cells have none.  Comparing their first and last characters shows it
    and costs much less than trimming by a list of characters.
    """
    bare = c.between("!", "~") & F.right(c, F.lit(1)).between("!", "~")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def clean_user_id(c: Column) -> Column:
    """ERP user id: drop NBSP anywhere, strip, upper-case; a whole-value NAN is blank."""
    s = F.upper(strip_text(F.replace(c, F.lit("\xa0"), F.lit(""))))
    return F.when(s == F.lit("NAN"), F.lit("")).otherwise(s)


def clean_identifier(c: Column) -> Column:
    """Document, supplier and company ids: trim, drop a trailing '.0'; blank, None, nan are null."""
    return _identifier(strip_text(c))


def clean_identifiers(c: Column) -> Column:
    """A list of ids, each cleaned like :func:`clean_identifier`."""
    return F.transform(F.transform(c, strip_text), _identifier)


def _identifier(text: Column) -> Column:
    s = F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text)
    return F.when(F.lower(s).isin("", "none", "nan"), F.lit(None).cast("string")).otherwise(s)


def parse_extract_date(c: Column) -> Column:
    """A real date written yyyy-MM-dd, optionally followed by a space and a time; else null."""
    written = c.rlike(r"^\d{4}-\d{2}-\d{2}(?: \d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$")
    return F.when(written, F.left(c, F.lit(10)).try_cast("date"))


def parse_amount(c: Column) -> Column:
    """Optional minus, digits, optional fraction as decimal(18,4); anything else is null."""
    return F.when(c.rlike(r"^-?\d+(\.\d+)?$"), c).try_cast("decimal(18,4)")


def sheet_text(c: Column) -> Column:
    """A workbook cell as trimmed text; missing cells are blank."""
    return F.coalesce(strip_text(c), F.lit(""))


def parse_day_first_or_iso(text: Column) -> Column:
    """ISO yyyy-M-d, d/M/yyyy, or a whole-number spreadsheet serial (days after 1899-12-30)."""
    iso = F.when(text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(text, "yyyy-M-d"))
    dmy = F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(text, "d/M/yyyy"))
    serial_txt = F.regexp_extract(text, r"^(\d{1,7})(?:\.0+)?$", 1)
    serial = F.when(serial_txt != "", F.date_add(F.lit("1899-12-30").cast("date"),
                                                 serial_txt.cast("int")))
    return F.coalesce(iso, dmy, serial)


def int_part(text: Column) -> Column:
    """Integer part of a decimal number written as text, like ``int(float(x))``; null if not numeric."""
    t = strip_text(text)
    num = F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t)
    return num.try_cast("double").try_cast("long")
