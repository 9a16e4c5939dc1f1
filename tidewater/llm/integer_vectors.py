"""Vectors with their components scaled and rounded down to integers.

Sums of integer products come out the same in any order, so results that depend on
comparisons of distances or scores don't change with the way the rows are dealt out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Larger components are set to this value. Sums of over 64 products of larger ones would
#: not fit 64 bits; scaled embeddings stay far below.
LARGEST = 1 << 27


def integer_vectors(rows: DataFrame, vector: Column, scale: int) -> DataFrame:
    """The rows with ``vector`` as an array of integers, ``floor(scale * x)`` each.

    Left out are rows whose vector is null or empty, holds null or non-finite components,
    or differs in length from most."""
    x = F.col("vector")
    whole = (rows.withColumn("vector", vector.cast("array<double>"))
             .filter(x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))))
    usual = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    limited = F.transform(x, lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int"))
    return whole.filter((F.size("vector") == (usual["n"] if usual else 0)) & (F.size("vector") > 0)).withColumn(
        "vector", limited)


def matrix(column: pa.ListArray) -> np.ndarray:
    """Equally long lists of integers as the rows of a matrix."""
    return column.flatten().to_numpy().astype("i8").reshape(len(column), -1)
