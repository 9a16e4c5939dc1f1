"""Explicit placement of rows on tasks.

``keyBy``-style redistribution is a hash repartition on the key, after which
``spark_partition_id()`` names the task holding a row. All rows of a key share
one task by definition, so a hot key's share of the data lands on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_by(df: DataFrame, keys: Sequence[str], n_tasks: int, task_col: str = "task") -> DataFrame:
    """Hash-partition rows by ``keys`` into ``n_tasks`` and tag each with its task."""
    return df.repartition(n_tasks, *keys).withColumn(task_col, F.spark_partition_id())


def spread(df: DataFrame, n_tasks: int, by: Sequence[str], task_col: str = "task") -> DataFrame:
    """Spread rows evenly over ``n_tasks`` parallel tasks and tag each with its task.

    ``by`` should be a unique row id; hashing it keeps placement the same when a
    task is retried.
    """
    return df.repartition(n_tasks, *by).withColumn(task_col, F.spark_partition_id())


def marker_partition(word: Column, marker: str, n: int, salt: Sequence[Column]) -> Column:
    """User partitioner: 0 when ``word`` contains ``marker`` (case-sensitive), else a
    stable hash of ``salt`` modulo ``n``."""
    return (F.when(word.contains(marker), F.lit(0))
            .otherwise(F.pmod(F.xxhash64(*salt), F.lit(n)).cast("int")))


def partition_by_rule(df: DataFrame, part_col: str, n: int) -> DataFrame:
    """Place each row on the partition its ``part_col`` names (0 to n-1)."""
    return df.repartitionById(n, F.col(part_col))
