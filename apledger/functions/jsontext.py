"""Canonical JSON text and content hashes.

Derived keys must not change between runs or engines, so their input is a
canonical JSON object: keys sorted, no white space, and every character
outside printable ASCII escaped as ``\\uXXXX`` (surrogate pairs above the
Basic Multilingual Plane), the form Python's ``json.dumps`` writes by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short escapes JSON defines for control characters, in code-point order.
_SHORT_ESCAPES = ((8, "\\b"), (9, "\\t"), (10, "\\n"), (12, "\\f"), (13, "\\r"))


def _u4(cp: Column) -> Column:
    return F.concat(F.lit("\\u"), F.lower(F.lpad(F.hex(cp), 4, "0")))


def _escape_code_point(ch: Column) -> Column:
    cp = F.ascii(ch)
    expr = F.when((cp >= 32) & (cp <= 126), ch)
    for code, esc in _SHORT_ESCAPES:
        expr = expr.when(cp == code, F.lit(esc))
    over = cp - 0x10000
    pair = F.concat(_u4(F.lit(0xD800) + F.shiftright(over, 10)), _u4(F.lit(0xDC00) + over.bitwiseAND(0x3FF)))
    return expr.when(cp > 0xFFFF, pair).otherwise(_u4(cp))


def json_string(c: Column) -> Column:
    """A string as a quoted JSON literal in ASCII-only form; null becomes ``null``."""
    s = F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), '"', '\\\\"')
    escaped = F.when(
        s.rlike(r"[^\x20-\x7e]"),
        F.array_join(F.transform(F.regexp_extract_all(s, F.lit(r"(?s)(.)"), 1), _escape_code_point), ""),
    ).otherwise(s)
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), escaped, F.lit('"')))


def json_object(fields: dict[str, Column], raw: tuple[str, ...] = ()) -> Column:
    """Compact JSON object with sorted keys; names in ``raw`` are emitted as numbers."""
    parts = []
    for i, name in enumerate(sorted(fields)):
        value = fields[name]
        text = F.coalesce(value.cast("string"), F.lit("null")) if name in raw else json_string(value)
        parts.append(F.lit(("," if i else "{") + f'"{name}":'))
        parts.append(text)
    parts.append(F.lit("}"))
    return F.concat(*parts)


def hash_key(prefix: str, text: Column, hex_digits: int) -> Column:
    """``prefix`` plus the first hex digits of the SHA-256 of UTF-8 text."""
    return F.concat(F.lit(prefix), F.substring(F.sha2(text, 256), 1, hex_digits))
