"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.enrich import is_small


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Store an intermediate result in the shared folder and read it back, so later
    steps neither compute it again nor depend on the executors that made it."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def side(df: DataFrame) -> DataFrame:
    """A stored table as the smaller side of a join: sent to all tasks if a count shows
    that it has at most 16 MB, so that the other side need not be shuffled."""
    return F.broadcast(df) if is_small(df, 16 << 20) else df


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the same
    for all nodes of a component.

    Each node points to the smallest of its neighbours and itself, pointers are
    followed to their end, and links between different ends make a smaller graph that
    is treated the same way. No component is ever gathered in one place.
    """
    numbers = count()

    def keep(df: DataFrame) -> DataFrame:
        return written(df, folder, f"step-{next(numbers)}")

    roots, links = None, keep(links.select("a", "b").filter("a != b"))
    while True:
        ways = links.union(links.select("b", "a"))
        up = keep(ways.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).select(
            F.col("a").alias("node"), "root"))
        while True:  # follow pointers, twice as far each time
            above = up.select(F.col("node").alias("root"), F.col("root").alias("above"))
            far = keep(up.join(side(above), "root", "left").select("node", "root", "above"))
            up = far.select("node", F.coalesce("above", "root").alias("root"))
            if far.filter("above != root").isEmpty():
                break
        roots = up if roots is None else keep(
            roots.join(side(up.select(F.col("node").alias("root"), F.col("root").alias("above"))), "root", "left")
            .select("node", F.coalesce("above", "root").alias("root")))
        ends = links.join(side(up.select(F.col("node").alias("a"), F.col("root").alias("x"))), "a").join(
            side(up.select(F.col("node").alias("b"), F.col("root").alias("y"))), "b")
        links = keep(ends.filter("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")))
        if links.isEmpty():
            return roots
