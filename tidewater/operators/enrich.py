"""Enrichment joins against lookup tables, broadcast only under a checked size.

A lookup table (host inventory, metric dictionary) is joined to every metric
row. When the lookup side is proven small, it is broadcast, so the large side
is never shuffled. The proof is a bounded count of the (deduplicated) lookup
rows: at most ``max_broadcast_bytes`` divided by the estimated size of one row
(8 bytes per number, Spark's default estimate of 20 bytes per string). Otherwise
the join is a regular shuffle join, which adaptive execution may still turn into
a broadcast at run time from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _type_size(t: T.DataType) -> int:
    """Spark's default size estimate of one value of a type."""
    if isinstance(t, (T.StringType, T.BinaryType)):
        return 20
    if isinstance(t, T.StructType):
        return sum(_type_size(f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return _type_size(t.elementType)
    if isinstance(t, T.MapType):
        return _type_size(t.keyType) + _type_size(t.valueType)
    if isinstance(t, T.DecimalType):
        return 8 if t.precision <= 18 else 16
    if isinstance(t, (T.ByteType, T.BooleanType)):
        return 1
    if isinstance(t, T.ShortType):
        return 2
    if isinstance(t, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    return 8


def row_size_estimate(df: DataFrame) -> int:
    """Estimated bytes per row from the schema's default sizes."""
    return max(1, sum(_type_size(f.dataType) for f in df.schema.fields))


def is_small(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` holds at most ``max_bytes`` by the row-size estimate.

    Counts at most one row past the limit, so a large input is not scanned whole.
    """
    max_rows = max_bytes // row_size_estimate(df)
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "left",
                max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting it when proven small."""
    side = F.broadcast(small) if is_small(small, max_broadcast_bytes) else small
    return big.join(side, on=on, how=how)


def latest_version(catalog: DataFrame, key: str = "host_id", version_col: str = "updated_at",
                   tie_breakers: Sequence[str] = ("host_name", "site", "os", "owner_team")
                   ) -> DataFrame:
    """One row per key: the greatest ``version_col``; ties go to the smallest
    tie-breaker values, nulls last."""
    order = [F.col(version_col).desc()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    w = Window.partitionBy(key).orderBy(*order)
    return catalog.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1).drop("_v")


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, time_col: str, version_col: str,
               columns: Sequence[str]) -> DataFrame:
    """Join each row with the version of its key that held at ``time_col``.

    That is the one with the greatest ``version_col`` not after it; of equal ones the one
    with the smallest ``columns`` in their order, nulls last. Each version becomes the
    interval up to the next one, so a row meets one version at most. Rows without a
    version get nulls.
    """
    order = Window.partitionBy(key, version_col).orderBy(*(F.col(c).asc_nulls_last() for c in columns))
    single = versions.withColumn("_n", F.row_number().over(order)).filter("_n = 1")
    until = F.lead(version_col).over(Window.partitionBy(key).orderBy(version_col))
    spans = single.filter(F.col(version_col).isNotNull()).select(
        F.col(key).alias("_key"), F.col(version_col).alias("_from"), until.alias("_until"), *columns)
    holds = ((F.col(key) == F.col("_key")) & (F.col("_from") <= F.col(time_col))
             & (F.col("_until").isNull() | (F.col(time_col) < F.col("_until"))))
    return rows.join(F.broadcast(spans) if is_small(spans) else spans, holds, "left").drop("_key", "_from", "_until")
