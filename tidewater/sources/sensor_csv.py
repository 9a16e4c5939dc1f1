"""Sensor CSV ingestion: raw lines to typed readings plus a quarantine of bad lines.

Gateways drop headerless files of ``id,timestamp,temperature`` lines. Lines are
read as text, one row per line, and parsed with native expressions against the
declared reading schema. A line is good when it has at least three fields
(after stripping one trailing carriage return and dropping trailing empty
fields), field 2 is an optional minus and digits that fit a bigint, and field 3,
spaces trimmed, is a signed decimal with optional fraction and exponent, NaN or
Infinity. Quotes have no special meaning and extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import java_split

READING_SCHEMA = "id string, timestamp bigint, temperature double"

# Field 2: optional minus sign, then digits.
TIMESTAMP_PATTERN = r"^-?[0-9]+\z"
# Field 3 after trimming spaces: signed decimal with optional fraction and
# exponent, or NaN, or Infinity.
TEMPERATURE_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"

REASONS = ("too_few_fields", "bad_timestamp", "bad_temperature")


def strip_one_cr(c: Column) -> Column:
    """Remove a single trailing carriage return."""
    return F.regexp_replace(c, "\r\\z", "")


def _parse_double(text: Column) -> Column:
    """Double value of text that matched ``TEMPERATURE_PATTERN``."""
    return (F.when(text.rlike("^[+-]?NaN$"), F.lit(float("nan")))
            .when(text.rlike("^[+]?Infinity$"), F.lit(float("inf")))
            .when(text == "-Infinity", F.lit(float("-inf")))
            .otherwise(text.try_cast("double")))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id``, ``timestamp``, ``temperature`` and ``reason`` (null for good lines).

    The parse is produced by a one-row generator, so a later filter on
    ``reason`` cannot be pushed beneath it and each line is parsed once.
    """
    staged = lines.select("*", java_split(strip_one_cr(F.col(line_col)), ",").alias("_fields"))
    fields = F.col("_fields")
    ts_text = F.get(fields, 1)
    temp_text = F.trim(F.get(fields, 2))
    ts_value = ts_text.try_cast("bigint")
    reason = (F.when(F.size(fields) < 3, F.lit("too_few_fields"))
              .when(~ts_text.rlike(TIMESTAMP_PATTERN) | ts_value.isNull(), F.lit("bad_timestamp"))
              .when(~temp_text.rlike(TEMPERATURE_PATTERN), F.lit("bad_temperature")))
    parsed = F.struct(F.get(fields, 0).alias("id"), ts_value.alias("timestamp"),
                      _parse_double(temp_text).alias("temperature"), reason.alias("reason"))
    return staged.select(*lines.columns, F.inline(F.array(parsed)))


def good_readings(parsed: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed readings of the good lines, with the declared reading schema."""
    return parsed.filter(F.col("reason").isNull()).select(
        *keep, F.col("id").cast("string"), F.col("timestamp").cast("bigint"),
        F.col("temperature").cast("double"))


def quarantined(parsed: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"),
                line_col: str = "line") -> DataFrame:
    """Bad lines with their raw text and the first failed check."""
    return parsed.filter(F.col("reason").isNotNull()).select(*keep, line_col, "reason")


def read_sensor_files(spark: SparkSession, root: str) -> DataFrame:
    """Read gateway CSV files under ``root`` as text, one row per line, with the
    file's path relative to ``root`` and the 1-based line number.

    Each file is read whole by one task (``wholetext``) so that line numbers are
    exact; gateway files are small (about a thousand lines), and there are many.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
           .select(F.col("_metadata.file_path").alias("path"), F.col("value")))
    return number_lines(raw, root)


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Split whole-file text rows (``path``, ``value``) into numbered lines."""
    prefix = root.rstrip("/") + "/"
    relative = F.regexp_replace(F.col("path"), "^.*?" + "\\Q" + prefix.split("://")[-1] + "\\E", "")
    lines = F.split(F.col("value"), "\n", -1)
    # A file ending in a newline has no line after it.
    lines = F.when(F.col("value").endswith("\n"), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    return raw.select(relative.alias("file_name"), F.posexplode(lines).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
