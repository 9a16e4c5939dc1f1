"""Declared schemas of the landed tables and readers for them.

Schemas are always declared, never inferred, so a drifted file fails loudly
instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed tables: one parquet dataset per name under a data folder.
TABLE_SCHEMAS = {
    "host_metrics": (
        "seq bigint, host_id bigint, endpoint_id bigint, metric_id bigint, "
        "metric_value double, collect_time bigint, agent string, aggregate string, "
        "upload_time bigint, metric_value_str string"),
    "metric_messages": (
        "partition_no int, msg_offset bigint, broker_time timestamp, "
        "msg_key string, payload string"),
    "sensor_readings": "seq bigint, id string, timestamp bigint, temperature double",
    "kiln_readings": "seq bigint, id string, timestamp bigint, temperature double",
    "sensor_lines": "file_name string, line_no bigint, line string",
    "text_lines": "line_id bigint, file_name string, line string",
    "host_catalog": (
        "host_id bigint, host_name string, site string, os string, "
        "owner_team string, updated_at timestamp"),
    "metric_defs": (
        "metric_id bigint, metric_name string, unit string, "
        "high_threshold double, description string"),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, "
        "o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream (new files become new micro-batches).

    The path may be a folder of parquet files or a single parquet file.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob lets a single-file dataset be streamed; this one fits its own name only.
    return reader.option("basePath", data_dir).parquet(f"{path[:-1]}[{path[-1]}]")
