"""Console output with an optional label, as ``label> text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled(text: Column, label: str | None = None) -> Column:
    return F.concat(F.lit(f"{label}> "), text) if label else text


def print_rows(df: DataFrame, text: Column, label: str | None = None, n: int = 20) -> None:
    """Show the first ``n`` rows' text (a bounded preview, not a full collect)."""
    df.select(labelled(text, label).alias("line")).show(n, truncate=False)


def print_stream(stream: DataFrame, text: Column, label: str | None = None, checkpoint: str | None = None):
    """Print every micro-batch's rows to the console; returns the started query."""
    writer = stream.select(labelled(text, label).alias("line")).writeStream.format("console") \
        .option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
