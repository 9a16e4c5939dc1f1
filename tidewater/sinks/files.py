"""File sinks: declared-schema CSV tables, day-partitioned tables, one folder per route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.time import DAY_MS


class SchemaMismatch(ValueError):
    """The rows do not have the sink's declared columns and types."""


def check_schema(df: DataFrame, declared: str | StructType) -> None:
    """Fail unless ``df`` has exactly the declared column names and types, in order."""
    want = declared if isinstance(declared, StructType) else StructType.fromDDL(declared)
    got = [(f.name, f.dataType) for f in df.schema.fields]
    expected = [(f.name, f.dataType) for f in want.fields]
    if got != expected:
        raise SchemaMismatch(f"sink expects {want.simpleString()}, got {df.schema.simpleString()}")


def write_csv_table(df: DataFrame, path: str, declared: str, mode: str = "append") -> None:
    """Write headerless, comma-separated CSV after checking the declared schema."""
    check_schema(df, declared)
    df.write.mode(mode).option("header", "false").option("sep", ",").csv(path)


def read_csv_table(spark: SparkSession, path: str, declared: str) -> DataFrame:
    return spark.read.schema(declared).option("header", "false").option("mode", "FAILFAST").csv(path)


def write_day_partitions(df: DataFrame, path: str, epoch_ms_col: str, day_col: str = "day") -> None:
    """Write partitioned by the UTC day of ``epoch_ms_col``; a rerun replaces only
    the days present in ``df`` (dynamic partition overwrite)."""
    day = F.date_from_unix_date(F.floor(F.col(epoch_ms_col) / DAY_MS).cast("int")).cast("string")
    (df.withColumn(day_col, day).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path))


def folder_name(route: Column) -> Column:
    """The name of a route's folder: it starts with a dot, so that an empty route has a
    name too and is not read back as null."""
    return F.concat(F.lit("."), route.cast("string"))


def write_routes(df: DataFrame, path: str, route_col: str = "route", fmt: str = "parquet") -> None:
    """One output folder per route value; the folder name escapes any character."""
    named = df.withColumn(route_col, folder_name(F.col(route_col)))
    named.write.mode("overwrite").partitionBy(route_col).format(fmt).save(path)


def read_routes(spark: SparkSession, path: str, schema: str, route_col: str = "route") -> DataFrame:
    """Read a routed folder back; route values come back exactly as written."""
    named = spark.read.schema(schema).option("basePath", path).parquet(path)
    return named.withColumn(route_col, F.expr(f"substring(`{route_col}`, 2)"))
