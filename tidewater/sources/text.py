"""Text sources: lines from files, from a socket, and literal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of text files, one row (``value``) per line."""
    return spark.read.text(path)


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files as a stream; files added later become new micro-batches."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as an unbounded stream (``value``).

    A socket cannot replay, so a restarted query loses what was sent while it
    was down; use a file or topic source where resuming matters.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table from literal rows given by the caller, with a declared schema."""
    return spark.createDataFrame(rows, schema)
