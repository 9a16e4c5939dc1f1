"""Relational sinks over JDBC: appends and keyed upserts.

Rows are written by the executors with Spark's JDBC writer. An upsert first
reduces each batch to the last arrival per key (a partial aggregation, so a hot
key costs no more than others), writes that to a staging table, and then runs a
single ``MERGE`` on the database. The table keeps the arrival position of each row, and
only later arrivals replace it, so replaying any batch leaves the table unchanged.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
           create_ddl: str | None = None) -> None:
    """Append rows to ``table``, creating it with ``create_ddl`` when it is missing."""
    if create_ddl:
        create_missing(df.sparkSession, url, properties or {}, table, create_ddl)
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   values: Sequence[str]) -> DataFrame:
    """The values of the last arrival (greatest ``order_col``) of each key."""
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order_col))
    return df.groupBy(*keys).agg(latest.alias("_l")).select(*keys, *[F.col(f"_l.{v}").alias(v) for v in values])


def upsert(df: DataFrame, url: str, table: str, keys: Sequence[str], values: Sequence[str],
           order_col: str, properties: dict[str, str] | None = None) -> None:
    """Update ``values`` of existing keys and insert new keys; the last arrival wins.

    ``table`` has ``order_col`` too: a row is updated only by a greater one."""
    props, values = properties or {}, [*values, order_col]
    staging = f"{table}_staging"
    latest_per_key(df, keys, order_col, values).write.mode("overwrite").jdbc(url, staging, properties=props)
    # Spark creates the staging table with quoted column names, so they are quoted here.
    on = " AND ".join(f't.{k} = s."{k}"' for k in keys)
    cols = [*keys, *values]
    merge = (f"MERGE INTO {table} t USING {staging} s ON {on} "
             f'WHEN MATCHED AND (t.{order_col} IS NULL OR t.{order_col} < s."{order_col}") '
             f"THEN UPDATE SET {', '.join(f'{v} = s.{chr(34)}{v}{chr(34)}' for v in values)} "
             f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) "
             f"VALUES ({', '.join(f's.{chr(34)}{c}{chr(34)}' for c in cols)})")
    execute(df.sparkSession, url, props, merge)


def upsert_batches(url: str, table: str, keys: Sequence[str], values: Sequence[str], order_col: str,
                   properties: dict[str, str] | None = None):
    """A ``foreachBatch`` function applying ``upsert`` to each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, url, table, keys, values, order_col, properties)
    return write


def append_batches(url: str, table: str, stream_id: str, properties: dict[str, str] | None = None,
                   create_ddl: str | None = None):
    """A ``foreachBatch`` function appending every micro-batch exactly once.

    ``stream_id`` names the stream's checkpoint: batch ids count from 0 in each one, so
    every stream that appends to the table, and every new checkpoint, needs its own.

    The batch is written to a staging table by the executors; then one database
    transaction copies it into ``table`` and records stream and batch id in
    ``<table>_batches``. A batch already recorded for the stream (a replay after a
    restart) is skipped, so rows are neither lost nor doubled.
    """
    props = properties or {}
    stream = stream_id.replace("'", "''")
    staging, marker = f"{table}_stage_{zlib.crc32(stream_id.encode()):08x}", f"{table}_batches"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if create_ddl:
            create_missing(spark, url, props, table, create_ddl)
        create_missing(spark, url, props, marker, f"CREATE TABLE {marker} (stream_id VARCHAR(200) NOT NULL, "
                       "batch_id BIGINT NOT NULL, PRIMARY KEY (stream_id, batch_id))")
        if query_scalar(spark, url, props, f"SELECT COUNT(*) FROM {marker} "
                        f"WHERE stream_id = '{stream}' AND batch_id = {batch_id}"):
            return
        batch.write.mode("overwrite").jdbc(url, staging, properties=props)
        cols = batch.columns
        execute_all(spark, url, props, [
            f"INSERT INTO {table} ({', '.join(cols)}) "
            f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM {staging}",
            f"INSERT INTO {marker} (stream_id, batch_id) VALUES ('{stream}', {batch_id})"])

    return write


def _connect(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def execute_all(spark: SparkSession, url: str, properties: dict[str, str], statements: Sequence[str]) -> None:
    """Run several statements in one transaction, from the Spark driver."""
    conn = _connect(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for statement in statements:
                stmt.execute(statement)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def query_scalar(spark: SparkSession, url: str, properties: dict[str, str], sql: str):
    """The first column of the first row of a query, from the Spark driver."""
    conn = _connect(spark, url, properties)
    try:
        stmt = conn.createStatement()
        try:
            rs = stmt.executeQuery(sql)
            return rs.getObject(1) if rs.next() else None
        finally:
            stmt.close()
    finally:
        conn.close()


def create_missing(spark: SparkSession, url: str, properties: dict[str, str], table: str, ddl: str) -> None:
    """Run ``ddl`` unless the database has ``table``. Databases store unquoted names in
    upper or lower case."""
    schema, _, name = table.rpartition(".")
    conn = _connect(spark, url, properties)
    try:
        for case in (str, str.upper, str.lower):
            if conn.getMetaData().getTables(None, case(schema) if schema else None, case(name), None).next():
                return
    finally:
        conn.close()
    execute(spark, url, properties, ddl)


def execute(spark: SparkSession, url: str, properties: dict[str, str], statement: str) -> None:
    """Run one SQL statement on the database from the Spark driver."""
    conn = _connect(spark, url, properties)
    try:
        stmt = conn.createStatement()
        try:
            stmt.execute(statement)
        finally:
            stmt.close()
    finally:
        conn.close()
