"""Text expressions with the semantics of the JVM string methods the jobs use.

* ``java_split``: ``String.split(sep)`` keeps leading and inner empty tokens and
  drops trailing ones; Spark's ``split`` keeps all of them.
* ``utf16_length``: ``String.length()`` counts UTF-16 code units; Spark's
  ``length`` counts code points.
* ``java_hash_code``: ``String.hashCode()``, 32-bit wrapping ``31*h + unit``.
* ``java_double_text``: ``Double.toString`` form of a double.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(c, sep: str = " ") -> Column:
    """Split at every occurrence of the literal ``sep``, dropping trailing empty tokens.

    ``""`` gives ``[""]``; a string made only of separators gives ``[]``.
    """
    c = _col(c)
    escaped = re.escape(sep)
    stripped = F.regexp_replace(c, f"(?:{escaped})+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, escaped, -1)))


def utf16_length(c) -> Column:
    """Number of UTF-16 code units (characters outside the basic plane count 2)."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def _wrap_signed(unsigned: Column) -> Column:
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)


def java_hash_code(c, factor: int = 1) -> Column:
    """``s.hashCode() * factor`` wrapped to a signed 32-bit int.

    The hash folds the UTF-16 code units (four hex digits each) of the string in
    bigint arithmetic modulo 2^32, so it never overflows under ANSI mode.
    """
    units = F.regexp_extract_all(F.hex(F.encode(_col(c), "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    folded = F.aggregate(
        units, F.lit(0).cast("bigint"),
        lambda acc, u: F.pmod(acc * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_32)))
    scaled = F.pmod(folded * F.lit(factor % _TWO_32).cast("bigint"), F.lit(_TWO_32))
    return F.when(_col(c).isNotNull(), _wrap_signed(scaled).cast("int"))


def java_double_text(c) -> Column:
    """``Double.toString`` text: shortest digits, a fractional part, and
    ``1.0E7`` form when the magnitude is at least 10^7 or below 10^-3.

    Some Java versions give large values such as 2.0E23 more digits than they need. Long
    texts with an exponent are therefore rounded to 15 or 16 digits where that reads back
    to the same value."""
    value = _col(c)
    text = value.cast("string")

    def rounded(places: int) -> Column:
        digits = F.format_string(f"%.{places}e", value)
        short = F.regexp_replace(F.regexp_replace(digits, r"0+e", "e"), r"\.e", ".0e")
        return F.when(digits.cast("double") == value, F.regexp_replace(short, r"e(?:\+|(-))0*", "E$1"))

    long = text.contains("E") & (F.length(text) > 17)
    return F.when(long, F.coalesce(rounded(14), rounded(15), text)).otherwise(text)


def null_text(c) -> Column:
    """A value's text, with ``null`` for a null value as string concatenation prints it."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def record_text(id_col="id", ts_col="timestamp", temp_col="temperature") -> Column:
    """``SensorReading{id='…', timestamp=…, temperature=…}``."""
    return F.concat(
        F.lit("SensorReading{id='"), null_text(id_col),
        F.lit("', timestamp="), null_text(ts_col),
        F.lit(", temperature="), F.coalesce(java_double_text(temp_col), F.lit("null")),
        F.lit("}"))
