"""Routing: labelled splits, side outputs, connected streams, per-key outputs.

A split is a route column computed in one pass; each branch is a filter on it,
so a job that writes several branches reads its input once (see
``tidewater.sinks.files.write_routes``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def greater_than(c, threshold: float) -> Column:
    """``c > threshold`` with JVM double semantics: NaN compares false.

    Spark orders NaN above every number, so the guard is needed.
    """
    c = _col(c)
    return (c > F.lit(threshold)) & ~F.isnan(c)


def less_than(c, threshold: float) -> Column:
    """``c < threshold``; NaN compares false here in Spark and on the JVM alike."""
    return _col(c) < F.lit(threshold)


def split_high_low(df: DataFrame, value_col: str = "temperature", threshold: float = 30.0,
                   route_col: str = "route") -> DataFrame:
    """Label rows ``high`` when value > threshold, else ``low`` (the threshold itself and
    NaN are low). Rows with a null value cannot be routed and are dropped."""
    return (df.filter(F.col(value_col).isNotNull())
            .withColumn(route_col, F.when(greater_than(value_col, threshold), F.lit("high"))
                        .otherwise(F.lit("low"))))


def side_output_low(df: DataFrame, value_col: str = "temperature", threshold: float = 30.0,
                    output_col: str = "output") -> DataFrame:
    """Label rows ``low-temp`` when value < threshold, else ``main`` (the threshold itself
    and NaN go to main). Rows with a null value are dropped."""
    return (df.filter(F.col(value_col).isNotNull())
            .withColumn(output_col, F.when(less_than(value_col, threshold), F.lit("low-temp"))
                        .otherwise(F.lit("main"))))


def select_route(df: DataFrame, label: str, route_col: str = "route") -> DataFrame:
    """One branch of a split."""
    return df.filter(F.col(route_col) == label)


def connect_map(first: DataFrame, second: DataFrame,
                map_first: Callable[[DataFrame], DataFrame],
                map_second: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map two inputs of different shape to one output shape and merge them
    (UNION ALL; columns one side lacks are null)."""
    return map_first(first).unionByName(map_second(second), allowMissingColumns=True)


def warnings_from_split(df: DataFrame, value_col: str = "temperature",
                        route_col: str = "route") -> DataFrame:
    """High rows become ``(temp, 'high temp warning')``, low rows ``(null, 'normal')``.

    This is the connected map of the two branches evaluated in a single pass
    over the labelled input.
    """
    high = F.col(route_col) == "high"
    return df.select(
        "*",
        F.when(high, F.col(value_col)).cast("double").alias("temp"),
        F.when(high, F.lit("high temp warning")).otherwise(F.lit("normal")).alias("status"))


def route_by(df: DataFrame, key_col: str, route_col: str = "route") -> DataFrame:
    """Route each row to the output named after its key, kept exactly as written."""
    return df.withColumn(route_col, F.col(key_col))
