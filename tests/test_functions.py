"""Column functions: JVM string and number semantics."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.javafmt import java_double
from tidewater.functions.text import (
    java_double_text, java_hash_code, java_split, record_text, utf16_length,
)
from tidewater.functions.time import epoch_day
from tidewater.operators import udfs


def test_java_split_keeps_leading_and_inner_empties(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("   ",), ("x\r",), ("a b\r ",)], "s string")
    got = [r[0] for r in df.select(java_split("s")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\r"], ["a", "b\r"]]


def test_java_split_on_commas_with_trailing_carriage_return(spark):
    df = spark.createDataFrame([("s,1,\r",), (",,",), ("a,,b,,",)], "s string")
    got = [r[0] for r in df.select(java_split("s", ",")).collect()]
    assert got == [["s", "1", "\r"], [], ["a", "", "b"]]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("传😀",), ("",), ("é",), ("a\tb ",), (None,)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [3, 0, 2, 4, None]


def test_hash_code_matches_known_values(spark):
    df = spark.createDataFrame([("sensor_1",), ("sensor_6",), ("sensor_7",), ("sensor_10",), ("传😀",)],
                               "s string")
    got = [r[0] for r in df.select(java_hash_code("s", 13)).collect()]
    assert got == [-772373508, -772373443, -772373430, 1826225652, 276105895]


def _py_hash(s: str, factor: int) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    h = (h * factor) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_hash_code_column_and_sql_function_agree(spark, sf001):
    udfs.register_hash_code(spark, "hash_code_13", 13)
    ids = spark.read.parquet(f"{sf001}/sensor_readings.parquet").select("id").distinct()
    ids.createOrReplaceTempView("ids_for_hash")
    rows = spark.sql("SELECT id, hash_code_13(id) AS h FROM ids_for_hash").collect()
    col = {r["id"]: r["h"] for r in ids.select("id", java_hash_code("id", 13).alias("h")).collect()}
    assert rows and all(col[r["id"]] == r["h"] == _py_hash(r["id"], 13) for r in rows)


def test_double_text_matches_java_format_on_data(spark, data_root):
    values = set()
    for folder in ("sf0.1", "odd"):
        base = f"{data_root}/{folder}"
        values |= {r[0] for r in spark.read.parquet(f"{base}/sensor_readings.parquet")
                   .select("temperature").distinct().collect()}
        values |= {r[0] for r in spark.read.parquet(f"{base}/host_metrics.parquet")
                   .select("metric_value").distinct().collect()}
    values |= {1e7, 0.001, 1e-4, 30.0, -273.15, -0.0, 9999999.99, 123456789.5, 2e-3}
    df = spark.createDataFrame([(v,) for v in values], "d double")
    bad = [(r["d"], r["t"]) for r in df.select("d", java_double_text("d").alias("t")).collect()
           if r["t"] != java_double(r["d"])]
    assert not bad, bad[:10]


def test_double_text_has_the_fewest_digits(spark):
    rnd = random.Random(4)
    values = [2e23, -2e23, 1e23, 8.41e21, 1.7976931348623157e308, 2.2250738585072014e-308]
    values += [rnd.randint(1, 10 ** rnd.randint(1, 16)) * 10.0 ** rnd.randint(-300, 290) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    bad = [tuple(r) for r in df.select("d", java_double_text("d")).collect() if r[1] != java_double(r[0])]
    assert not bad, bad[:10]


def test_record_text(spark):
    df = spark.createDataFrame([("sensor_1", 1547718234, 36.8), ("x", None, None), ("y", 1, 1e7)],
                               "id string, timestamp long, temperature double")
    got = [r[0] for r in df.select(record_text()).collect()]
    assert got == ["SensorReading{id='sensor_1', timestamp=1547718234, temperature=36.8}",
                   "SensorReading{id='x', timestamp=null, temperature=null}",
                   "SensorReading{id='y', timestamp=1, temperature=1.0E7}"]


def test_epoch_day_is_utc(spark):
    df = spark.createDataFrame([(0,), (86399,), (86400,), (-1,)], "s long")
    got = [str(r[0]) for r in df.select(epoch_day("s")).collect()]
    assert got == ["1970-01-01", "1970-01-01", "1970-01-02", "1969-12-31"]


def test_split_id_sql_table_function_matches_column_form(spark):
    udfs.register_split_id(spark, "split_id_t")
    ids = ["sensor_10", "SENSOR_3", "sensor_012", "sensor_", "sensor-5", "sensor_7x", "", "a_b_1",
           "x_+4", "x_99999999999", "__", " sensor_2"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(ids)], "seq long, id string")
    df.createOrReplaceTempView("ids_split")
    sql_rows = {(r["seq"], r["word"], r["length"]) for r in
                spark.sql("SELECT t.seq, f.word, f.length FROM ids_split t, LATERAL split_id_t(t.id) f").collect()}
    col_rows = {(r["seq"], r["word"], r["length"]) for r in udfs.split_id_lateral(df).collect()}
    assert sql_rows == col_rows == {(0, "sensor", 10), (1, "SENSOR", 3), (2, "sensor", 12), (8, "x", 4),
                                    (11, " sensor", 2)}


def test_avg_sql_aggregate_matches_native(spark):
    udfs.register_avg_temp(spark, "avgTempT")
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 2.0), ("b", None), ("c", float("nan")),
                                ("c", 1.0)], "id string, t double")
    df.createOrReplaceTempView("temps_for_avg")
    means = spark.sql("SELECT id, avgTempT(t) FROM temps_for_avg GROUP BY id")
    assert "partial_avg" in means._jdf.queryExecution().executedPlan().toString()
    sql = {r[0]: r[1] for r in means.collect()}
    native = {r[0]: r[1] for r in df.groupBy("id").agg(udfs.avg_temp("t")).collect()}
    assert sql["a"] == native["a"] == 1.5
    assert sql["b"] is None and native["b"] is None
    assert sql["c"] != sql["c"] and native["c"] != native["c"]
