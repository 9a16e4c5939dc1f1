"""Sensor CSV ingestion jobs: typed readings, quarantine and its daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.sensor_csv import good_readings, parse_lines, quarantined
from tidewater.sources.tables import read_table


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "sensor_lines"))


def sensor_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the good gateway lines."""
    return good_readings(_parsed(spark, data_dir))


def sensor_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected gateway lines with the reason."""
    return quarantined(_parsed(spark, data_dir))


def sensor_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per file-drop day (the folder after ``readings/``) and reason."""
    bad = quarantined(_parsed(spark, data_dir))
    day = F.regexp_extract(F.col("file_name"), r"readings/([^/]*)/", 1)
    return bad.groupBy(day.alias("day"), "reason").agg(F.count(F.lit(1)).alias("lines"))


def comma_field_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated field of each raw line (trailing empties dropped)."""
    from tidewater.functions.text import java_split
    lines = read_table(spark, data_dir, "sensor_lines")
    return lines.select("file_name", "line_no",
                        F.posexplode(java_split("line", ",")).alias("pos", "field"))


def prefix_filter(spark: SparkSession, data_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Raw lines that start with ``prefix`` (case-sensitive)."""
    lines = read_table(spark, data_dir, "sensor_lines")
    return lines.filter(F.col("line").startswith(prefix)).select("file_name", "line_no", "line")


# --- reference SQL (DuckDB) ------------------------------------------------------------
# Independent statements of what the jobs above return, over views named after
# the landed tables. Tests run them in DuckDB and compare with the Spark jobs.

_SENSOR_LINE_FIELDS_CTE = """
WITH s AS (
  SELECT *, regexp_replace(line, '\\r$', '') AS body FROM sensor_lines),
f AS (
  SELECT *, CASE WHEN body = '' THEN [''] WHEN regexp_replace(body, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(body, ',+$', ''), ',') END AS fields FROM s),
c AS (
  SELECT *, CASE
      WHEN len(fields) < 3 THEN 'too_few_fields'
      WHEN NOT regexp_full_match(fields[2], '-?[0-9]+') OR TRY_CAST(fields[2] AS BIGINT) IS NULL
        THEN 'bad_timestamp'
      WHEN NOT regexp_full_match(trim(fields[3], ' '),
             '[+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')
        THEN 'bad_temperature' END AS reason
  FROM f)
"""

GOOD_SENSOR_LINES_SQL = _SENSOR_LINE_FIELDS_CTE + """
SELECT file_name, line_no, fields[1] AS id, CAST(fields[2] AS BIGINT) AS timestamp,
       CAST(regexp_replace(trim(fields[3], ' '), '^\\+', '') AS DOUBLE) AS temperature
FROM c WHERE reason IS NULL
"""

REJECTED_SENSOR_LINES_PER_DAY_SQL = _SENSOR_LINE_FIELDS_CTE + """
SELECT regexp_extract(file_name, 'readings/([^/]*)/', 1) AS day, reason, count(*) AS lines
FROM c WHERE reason IS NOT NULL GROUP BY ALL
"""

SENSOR_LINE_FIELDS_SQL = """
WITH f AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM sensor_lines)
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS pos, fields[i] AS field
FROM f, range(1, len(fields) + 1) AS r(i)
"""

SENSOR1_PREFIX_LINES_SQL = """
SELECT file_name, line_no, line FROM sensor_lines WHERE starts_with(line, 'sensor_1')
"""

REJECTED_SENSOR_LINES_SQL = _SENSOR_LINE_FIELDS_CTE + """
SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL
"""
