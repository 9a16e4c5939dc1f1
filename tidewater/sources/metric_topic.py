"""Metric topic records: raw landing, JSON parsing, quarantine and relaying.

A record's payload is the agent's JSON text. Parsing uses a declared schema in
which every field is read as text, so a number sent as a quoted string and an
unquoted one read the same; each field is then converted with an exact rule. A
payload is good when it is one JSON object; anything else (truncated, empty,
blank, not JSON) is quarantined with its topic position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_COLUMNS = ("partition_no", "msg_offset", "broker_time", "msg_key", "payload")

# The nine fields of a metric record, in declared order, with their types.
METRIC_FIELDS = (
    ("host_id", "bigint"), ("endpoint_id", "bigint"), ("metric_id", "bigint"),
    ("metric_value", "double"), ("collect_time", "bigint"), ("agent", "string"),
    ("aggregate", "string"), ("upload_time", "bigint"), ("metric_value_str", "string"),
)
# The seven-field typed table: the first seven fields, with a boolean aggregate.
TABLE_FIELDS = (
    ("host_id", "bigint"), ("endpoint_id", "bigint"), ("metric_id", "bigint"),
    ("metric_value", "double"), ("collect_time", "bigint"), ("agent", "string"),
    ("aggregate", "boolean"),
)

# Every field read as text.
_TEXT_SCHEMA = "struct<" + ",".join(f"`{n}`:string" for n, _ in METRIC_FIELDS) + ">"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

INTEGER_PATTERN = r"^-?[0-9]+\z"
NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_json_object(payload: Column) -> Column:
    """True when the payload is exactly one JSON object, with white space around it at most."""
    return _fields_as_text(payload).isNotNull()


def _to_bigint(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def _to_double(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _to_boolean(text: Column) -> Column:
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def _convert(text: Column, kind: str) -> Column:
    if kind == "bigint":
        return _to_bigint(text)
    if kind == "double":
        return _to_double(text)
    if kind == "boolean":
        return _to_boolean(text)
    return text


def _fields_as_text(payload: Column) -> Column:
    """The fields of a payload that is one JSON object, else null.

    The parser ignores what follows the first value, so the payload is read as the only
    element of an array: anything behind the object breaks the array or adds elements. A
    payload that closes the array itself must also parse as the value of an object.
    """
    rows = F.from_json(F.concat(F.lit("["), payload, F.lit("\n]")), f"array<{_TEXT_SCHEMA}>", _PARSE_OPTIONS)
    only = F.transform(F.array(rows), lambda r: F.when(F.size(r) == 1, F.get(r, 0)))[0]
    as_value = F.from_json(F.concat(F.lit('{"value":'), payload, F.lit("\n}")), "value string", _PARSE_OPTIONS)
    closes_array = payload.rlike(r"\}[ \t\r\n]*\]")
    return F.when(payload.rlike(r"^[ \t\r\n]*\{") & F.when(
        closes_array, as_value.getField("value").isNotNull()).otherwise(True), only)


def with_parsed(records: DataFrame, fields=METRIC_FIELDS, payload_col: str = "payload") -> DataFrame:
    """Add ``good`` and the typed fields (null for records that are not JSON objects).

    The payload is parsed once; the result comes out of a one-row generator, so
    a later filter on ``good`` cannot be pushed beneath it and re-run the parse.
    """
    parsed_once = records.select("*", _fields_as_text(F.col(payload_col)).alias("_text"))
    staged = parsed_once.select("*", F.col("_text").isNotNull().alias("_good"))
    good = F.col("_good")
    parsed = F.struct(good.alias("good"), *[
        F.when(good, _convert(F.col("_text").getField(name), kind)).cast(kind).alias(name)
        for name, kind in fields])
    return staged.select(*records.columns, F.inline(F.array(parsed)))


def with_field_types(records: DataFrame, payload_col: str = "payload") -> DataFrame:
    """The records that are JSON objects, with ``types``: each own field's name and JSON type.

    Of a name that an object repeats, the last value counts. Spark rejects repeated names inside
    a value unless told otherwise, so that setting is made in the session.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payload = F.col(payload_col)
    fields = F.map_entries(F.from_json(payload, "map<string,variant>", _PARSE_OPTIONS))

    def kind(value: Column) -> Column:
        name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        return (F.when(name.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(name)).when(name == "VOID", "null")
                .otherwise("number"))

    last = F.aggregate(fields, F.expr("cast(map() as map<string,string>)"), lambda known, field: F.map_concat(
        F.map_filter(known, lambda name, _: name != field["key"]), F.create_map(field["key"], kind(field["value"]))))
    return records.filter(is_json_object(payload)).withColumn("types", last)


def parse_metrics(records: DataFrame, keep=("partition_no", "msg_offset")) -> tuple[DataFrame, DataFrame]:
    """Split topic records into nine-field metrics and a quarantine.

    Returns ``(metrics, quarantine)``; metrics keep the topic position ``keep``.
    """
    parsed = with_parsed(records, METRIC_FIELDS)
    metrics = parsed.filter("good").select(*keep, *[n for n, _ in METRIC_FIELDS])
    quarantine = parsed.filter(~F.col("good")).select(*keep, "payload")
    return metrics, quarantine


def parse_table_rows(records: DataFrame, keep=("partition_no", "msg_offset")) -> DataFrame:
    """Seven-field typed table rows of the records that are JSON objects."""
    parsed = with_parsed(records, TABLE_FIELDS)
    return parsed.filter("good").select(*keep, *[n for n, _ in TABLE_FIELDS])


def relay_value(fields=TABLE_FIELDS) -> Column:
    """The outgoing compact JSON message: exactly the table's fields, nulls as null."""
    return F.to_json(F.struct(*[F.col(n) for n, _ in fields]), {"ignoreNullFields": "false"})


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", options: dict[str, str] | None = None
               ) -> DataFrame:
    """Consume a Kafka topic as a stream of raw records shaped like the landed table."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("partition_no"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"))
