"""File, text and socket sources."""

from __future__ import annotations

import tempfile

from tests.streams import write_gateway_files
from tests.test_streaming import _same
from tidewater.sources.sensor_csv import read_sensor_files
from tidewater.sources.tables import read_table
from tidewater.sources.text import literal_rows, read_socket, read_text_files


def test_gateway_files_read_back_as_the_landed_lines(spark, sf001):
    root = tempfile.mkdtemp(prefix="tidewater-files-")
    write_gateway_files(sf001, root)
    _same(read_sensor_files(spark, root), read_table(spark, sf001, "sensor_lines"))


def test_text_files_one_row_per_line(spark):
    root = tempfile.mkdtemp(prefix="tidewater-text-")
    lines = ["pump 4 restarted", "", "valve left open, see pump 4"]
    with open(f"{root}/notes.txt", "w") as fh:
        # Made-up notes, one of them empty.
        fh.write("\n".join(lines) + "\n")
    assert [r[0] for r in read_text_files(spark, root).collect()] == lines


def test_socket_source_builds_an_unbounded_stream(spark):
    stream = read_socket(spark, "localhost", 9999)
    assert stream.isStreaming and stream.columns == ["value"]


def test_literal_rows_keep_the_declared_schema(spark):
    df = literal_rows(spark, [("alex", 18), ("peter", 43), ("alex", 23)], "name string, age int")
    assert df.schema.simpleString() == "struct<name:string,age:int>" and df.count() == 3


def test_text_stream_and_console_sink(spark):
    from pyspark.sql import functions as F

    from tidewater.sinks.console import print_stream
    from tidewater.sources.text import read_text_stream
    from tidewater.streaming.jobs import proctime_column
    root = tempfile.mkdtemp(prefix="tidewater-textstream-")
    with open(f"{root}/a.txt", "w") as fh:
        # Made-up notes for the test.
        fh.write("hello world\nhello spark\n")
    stream = read_text_stream(spark, root, max_files_per_trigger=1)
    query = print_stream(stream, F.col("value"), label="note",
                         checkpoint=tempfile.mkdtemp(prefix="tidewater-ck-"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    timed = proctime_column(stream.withColumnRenamed("value", "line"))
    assert timed.isStreaming and "proctime" in timed.columns
