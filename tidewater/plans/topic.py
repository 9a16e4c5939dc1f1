"""Jobs over the metric topic's records: landing, parsing, relaying,
deduplication, per-partition counts and the topic-to-rollup pipeline.

A record's position is ``(partition_no, msg_offset)``; its payload is JSON text.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import MINUTE_MS, floor_to
from tidewater.operators.sequence import DEFAULT_CHUNKING, Chunking, Measure, running
from tidewater.operators.udfs import map_with_setup as map_batches_with_setup
from tidewater.sources import metric_topic as topic
from tidewater.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_messages")


def topic_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record unchanged, with its partition, offset and broker time."""
    return _records(spark, data_dir).select(*topic.RAW_COLUMNS)


def metric_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-field metrics parsed from the JSON payloads, with their topic position."""
    metrics, _ = topic.parse_metrics(_records(spark, data_dir))
    return metrics


def metric_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose payload is not a JSON object."""
    _, quarantine = topic.parse_metrics(_records(spark, data_dir))
    return quarantine


def metric_topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-field typed rows and the compact JSON message relayed for each."""
    rows = topic.parse_table_rows(_records(spark, data_dir))
    return rows.withColumn("value", topic.relay_value())


def metric_db_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-field rows appended to the relational table (every delivery)."""
    return topic.parse_table_rows(_records(spark, data_dir), keep=())


def metric_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct payload: its earliest copy and the number of copies."""
    recs = _records(spark, data_dir).filter(topic.is_json_object(F.col("payload")))
    first = F.min_by(F.struct("partition_no", "msg_offset"),
                     F.struct("broker_time", "partition_no", "msg_offset"))
    return (recs.groupBy("payload").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
            .select("f.partition_no", "f.msg_offset", "payload", "copies"))


def metric_topic_to_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute rollup per host and metric from distinct, valid payloads."""
    recs = _records(spark, data_dir).select("payload").filter(topic.is_json_object(F.col("payload")))
    distinct = recs.distinct()
    parsed = topic.with_parsed(distinct, topic.METRIC_FIELDS)
    valid = parsed.filter(F.col("host_id").isNotNull() & F.col("metric_id").isNotNull()
                          & F.col("upload_time").isNotNull() & F.col("metric_value").isNotNull()
                          & ~F.isnan("metric_value"))
    return valid.groupBy("host_id", "metric_id",
                         floor_to("upload_time", MINUTE_MS).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("metric_value").alias("avg_value"),
        F.max("metric_value").alias("max_value"))


def partition_running_count(spark: SparkSession, data_dir: str,
                            chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Per topic partition in offset order, the running number of records."""
    recs = _records(spark, data_dir).select("partition_no", "msg_offset")
    return running(recs, ["partition_no"], ["msg_offset"], {"n": Measure("count", F.lit(1))},
                   chunking=chunking)


def map_with_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the number of top-level fields of its JSON object payload (null
    when the payload is not one), decoded with one JSON decoder per task."""

    def process(decoder: json.JSONDecoder, batch: pa.RecordBatch) -> pa.RecordBatch:
        fields = []
        for text in batch.column(2).to_pylist():
            try:
                doc = decoder.decode(text) if text is not None else None
            except ValueError:
                doc = None
            fields.append(len(doc) if isinstance(doc, dict) else None)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(fields, pa.int32())],
            names=["partition_no", "msg_offset", "n_fields"])

    recs = _records(spark, data_dir).select("partition_no", "msg_offset", "payload")
    return map_batches_with_setup(recs, json.JSONDecoder, process,
                                  "partition_no int, msg_offset bigint, n_fields int")


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the fields and JSON types that messages carry, how many have them, and since when."""
    rows = topic.with_field_types(_records(spark, data_dir).select("broker_time", "payload")).select(
        F.to_date("broker_time").alias("day"), "broker_time", "types")
    # A message also counts for its day under no field, so one pass gives the day's total.
    entries = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"))),
                       F.map_entries("types"))
    counts = rows.select("day", "broker_time", F.inline(entries)).groupBy(
        "day", F.col("key").alias("field"), F.col("value").alias("type")).agg(
        F.count("*").alias("messages"), F.min("broker_time").alias("first_seen"))
    total = F.max(F.when(F.col("field").isNull(), F.col("messages"))).over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("messages") / total).filter("field is not null").select(
        "day", "field", "type", "messages", "share", "first_seen")


# --- reference SQL (DuckDB) ------------------------------------------------------------
# Independent statements of what the jobs above return, over views named after
# the landed tables. Tests run them in DuckDB and compare with the Spark jobs.

TOPIC_RECORDS_SQL = """
SELECT partition_no, msg_offset, broker_time, msg_key, payload FROM metric_messages
"""

PARTITION_RUNNING_COUNTS_SQL = """
SELECT partition_no, msg_offset,
       row_number() OVER (PARTITION BY partition_no ORDER BY msg_offset) AS n
FROM metric_messages
"""

_OBJECT_RECORDS_CTE = """
WITH g AS (
  SELECT * FROM metric_messages
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
t AS (
  SELECT partition_no, msg_offset, payload,
         json_extract_string(payload, '$.host_id') AS host_id,
         json_extract_string(payload, '$.endpoint_id') AS endpoint_id,
         json_extract_string(payload, '$.metric_id') AS metric_id,
         json_extract_string(payload, '$.metric_value') AS metric_value,
         json_extract_string(payload, '$.collect_time') AS collect_time,
         json_extract_string(payload, '$.agent') AS agent,
         json_extract_string(payload, '$.aggregate') AS aggregate,
         json_extract_string(payload, '$.upload_time') AS upload_time,
         json_extract_string(payload, '$.metric_value_str') AS metric_value_str
  FROM g),
typed AS (
  SELECT partition_no, msg_offset, payload,
    CASE WHEN regexp_full_match(host_id, '-?[0-9]+') THEN TRY_CAST(host_id AS BIGINT) END AS host_id,
    CASE WHEN regexp_full_match(endpoint_id, '-?[0-9]+') THEN TRY_CAST(endpoint_id AS BIGINT) END AS endpoint_id,
    CASE WHEN regexp_full_match(metric_id, '-?[0-9]+') THEN TRY_CAST(metric_id AS BIGINT) END AS metric_id,
    CASE WHEN regexp_full_match(metric_value, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(metric_value AS DOUBLE) END AS metric_value,
    CASE WHEN regexp_full_match(collect_time, '-?[0-9]+') THEN TRY_CAST(collect_time AS BIGINT) END AS collect_time,
    agent, aggregate,
    CASE WHEN regexp_full_match(upload_time, '-?[0-9]+') THEN TRY_CAST(upload_time AS BIGINT) END AS upload_time,
    metric_value_str
  FROM t)
"""

PARSED_METRIC_RECORDS_SQL = _OBJECT_RECORDS_CTE + """
SELECT partition_no, msg_offset, host_id, endpoint_id, metric_id, metric_value, collect_time,
       agent, aggregate, upload_time, metric_value_str
FROM typed
"""

TYPED_METRIC_TABLE_ROWS_SQL = _OBJECT_RECORDS_CTE + """
SELECT host_id, endpoint_id, metric_id, metric_value, collect_time, agent,
       CASE lower(aggregate) WHEN 'true' THEN true WHEN 'false' THEN false END AS aggregate
FROM typed
"""

FIRST_COPY_PER_PAYLOAD_SQL = """
WITH g AS (
  SELECT *, row_number() OVER (PARTITION BY payload ORDER BY broker_time, partition_no, msg_offset) AS rk,
         count(*) OVER (PARTITION BY payload) AS copies
  FROM metric_messages WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
SELECT partition_no, msg_offset, payload, copies FROM g WHERE rk = 1
"""

DISTINCT_PAYLOAD_MINUTE_ROLLUP_SQL = _OBJECT_RECORDS_CTE + """
, d AS (SELECT DISTINCT payload, host_id, metric_id, metric_value, upload_time FROM typed)
SELECT host_id, metric_id, upload_time - upload_time % 60000 AS minute_start, count(*) AS cnt,
       avg(metric_value) AS avg_value, max(metric_value) AS max_value
FROM d
WHERE host_id IS NOT NULL AND metric_id IS NOT NULL AND upload_time IS NOT NULL
  AND metric_value IS NOT NULL AND CAST(metric_value AS VARCHAR) <> 'nan'
GROUP BY ALL
"""

SITE_DAY_TOTALS_PER_HOUR_SQL = _OBJECT_RECORDS_CTE + """
, sites AS (
  SELECT host_id, site FROM host_catalog QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY updated_at DESC,
    host_name NULLS LAST, site NULLS LAST, os NULLS LAST, owner_team NULLS LAST) = 1),
m AS (
  SELECT site, host_id, upload_time, make_timestamp(upload_time * 1000)::DATE AS day,
         date_trunc('hour', min(r.broker_time)) + INTERVAL 1 HOUR AS hour_end
  FROM typed t JOIN metric_messages r USING (partition_no, msg_offset) LEFT JOIN sites USING (host_id)
  WHERE host_id IS NOT NULL AND upload_time IS NOT NULL GROUP BY site, host_id, upload_time, t.payload)
SELECT h.hour_end, h.site, h.day, count(*) AS messages, count(DISTINCT host_id) AS hosts, max(upload_time) AS latest
FROM (SELECT DISTINCT hour_end, site, day FROM m) h
JOIN m ON m.site IS NOT DISTINCT FROM h.site AND m.day = h.day AND m.hour_end <= h.hour_end
GROUP BY ALL
"""

NON_OBJECT_RECORDS_SQL = """
SELECT partition_no, msg_offset, payload FROM metric_messages
WHERE NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
"""

FIELD_TYPES_PER_DAY_SQL = """
WITH objects AS (
  SELECT *, broker_time::TIMESTAMP::DATE AS day FROM metric_messages
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
fields AS (
  SELECT o.partition_no, o.msg_offset, o.day, o.broker_time, e.key AS field, arg_max(e.type, e.id) AS type
  FROM objects o, json_each(o.payload) e GROUP BY ALL)
SELECT day, field, CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type,
       count(*) AS messages, count(*) / (SELECT count(*) FROM objects o WHERE o.day = fields.day) AS share,
       min(broker_time) AS first_seen
FROM fields GROUP BY 1, 2, 3
"""

NOTICES_HALF_AN_HOUR_APART_SQL = "WITH RECURSIVE" + _OBJECT_RECORDS_CTE.removeprefix("\nWITH") + """
, first_copies AS (
  SELECT t.*, r.broker_time FROM typed t JOIN metric_messages r USING (partition_no, msg_offset)
  QUALIFY row_number() OVER (PARTITION BY t.payload ORDER BY r.broker_time, partition_no, msg_offset) = 1),
breaches AS (
  SELECT partition_no, msg_offset, host_id, metric_id, metric_value, broker_time,
         row_number() OVER (PARTITION BY host_id, metric_id ORDER BY broker_time, partition_no, msg_offset) AS n
  FROM first_copies JOIN metric_defs USING (metric_id)
  WHERE host_id IS NOT NULL AND isfinite(metric_value) AND isfinite(high_threshold) AND metric_value > high_threshold),
chain AS (
  SELECT host_id, metric_id, n, broker_time, 0::BIGINT AS before FROM breaches WHERE n = 1
  UNION ALL
  SELECT b.host_id, b.metric_id, min(b.n), min(b.broker_time), c.n
  FROM chain c JOIN breaches b ON b.host_id = c.host_id AND b.metric_id = c.metric_id
    AND b.broker_time >= c.broker_time + INTERVAL 30 MINUTE
  GROUP BY b.host_id, b.metric_id, c.n)
SELECT partition_no, msg_offset, host_id, metric_id, metric_value, b.broker_time AS sent_at, n - before - 1 AS held_back
FROM chain JOIN breaches b USING (host_id, metric_id, n)
"""
