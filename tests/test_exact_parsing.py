"""Which payloads, lines and ids count as good, down to the last character.

All inputs are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.operators.clustering import kmeans
from tidewater.operators.udfs import register_split_id, split_id_lateral
from tidewater.sinks import files, jdbc
from tidewater.sources.metric_topic import with_parsed
from tidewater.sources.sensor_csv import parse_lines


def test_payload_is_exactly_one_json_object(spark):
    good = ['{"host_id":1}', '\n{"host_id":1}\n', '\t{"host_id": "1"}', ' {"host_id":1}\r\n ', '{}',
            '{"host_id":1,"x":[{"a":[1]},{}],"y":[[1],[2]]}', '{"host_id":1,"agent":"}],[{"}']
    bad = ['{"host_id":1}{"host_id":2}', '{"host_id":1}}', "{'host_id':1}", "NaN", '{"host_id":NaN}', "", " ", None,
           "null", '[{"host_id":1}]', '{"host_id":1}],[{"host_id":2}', '{"host_id":1}]', '{"host_id":1},{"host_id":2}',
           '{"host_id":1', '{{"host_id":1}', '"text"', '{"host_id":1} x', '{"host_id":1},']
    rows = spark.createDataFrame([(p, True) for p in good] + [(p, False) for p in bad], "payload string, want boolean")
    for r in with_parsed(rows).collect():
        assert r.good == r.want, r.payload
        assert r.host_id == (1 if r.want and r.payload != "{}" else None), r.payload


def test_line_fields_end_where_they_end(spark):
    lines = {"s,1,2": None, "s,1,2\r": None, "s,1, 2 ": None, "s,1,2\r\r": "bad_temperature",
             "s,1\r,2": "bad_timestamp", "s,1,2\u2028": "bad_temperature", "s,1\n,2": "bad_timestamp"}
    got = parse_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {r.line: r.reason for r in got} == lines


def test_split_id_needs_a_whole_number(spark):
    ids = spark.createDataFrame([("sensor_7",), ("sensor_7\n",), ("sensor_ 7",)], "id string")
    assert [(r.id, r.length) for r in split_id_lateral(ids).collect()] == [("sensor_7", 7)]
    register_split_id(spark, "split_whole_id")
    ids.createOrReplaceTempView("odd_ids")
    rows = spark.sql("SELECT id, s.length FROM odd_ids, LATERAL split_whole_id(id) s").collect()
    assert [tuple(r) for r in rows] == [("sensor_7", 7)]


def test_empty_route_is_not_null(spark, tmp_path):
    routed = spark.createDataFrame([(1, ""), (2, "a/b=c"), (3, None)], "seq long, route string")
    files.write_routes(routed, str(tmp_path / "routes"))
    got = files.read_routes(spark, str(tmp_path / "routes"), "seq long, route string").collect()
    assert sorted((r.seq, r.route) for r in got) == [(1, ""), (2, "a/b=c"), (3, None)]


def test_two_streams_append_to_one_table(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    ddl = "CREATE TABLE landed (seq BIGINT)"
    sinks = [jdbc.append_batches(url, "landed", name, props, create_ddl=ddl) for name in ("north", "south")]
    for k, sink in enumerate(sinks):
        for batch in (0, 1, 1):  # the last one is replayed
            sink(spark.range(10 * k + batch, 10 * k + batch + 1).select(F.col("id").alias("seq")), batch)
    assert sorted(r[0] for r in spark.read.jdbc(url, "landed", properties=props).collect()) == [0, 1, 10, 11]


def test_clusters_need_distinct_vectors(spark):
    points = spark.createDataFrame([(i, [1.0, float(i % 2)]) for i in range(6)], "id long, v array<double>")
    with pytest.raises(ValueError, match="2 distinct"):
        kmeans(points, "id", "v", 3)
    assert {r.distance for r in kmeans(points, "id", "v", 2).collect()} == {0.0}
