"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Two texts are linked when at least three quarters of their distinct five-word shingles
are common. The join finds all links that matter without comparing all pairs:

* Documents with too many shingles of their own can't have links (``screening``).
* The shingles of the others have one order, from those in the fewest texts to those in the
  most. Texts that are similar enough share a shingle among the first quarter of each set,
  so only these are joined (``prefixes``).
* The position of the first common shingle bounds how long the other set may be; what
  doesn't fit is dropped. The rest are verified once, on the whole texts.

Groups may have any size, so pairs within one are not listed. All texts that share a
shingle are compared with one of them, the centre; those linked to it need no further
comparison with each other. What is left apart is then compared with the whole group,
many more texts in each step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected, side, written
from tidewater.llm.prefixes import rarest_shingles
from tidewater.llm.screening import screened
from tidewater.llm.shingles import shingle_set
from tidewater.operators.enrich import is_small
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table

PERCENT = 75
#: Groups of at most so many texts are compared in full at once.
CENTRES = 8
#: Each step compares 2 ** GROWTH times as many texts of a group as the one before.
GROWTH = 4


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` of sets whose texts are similar enough."""
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found, last, known = [], None, None
        for x, y in zip(left.to_pylist(), right.to_pylist()):
            if y != last:
                last, known = y, shingle_set(y)
            own = shingle_set(x)
            common = len(np.intersect1d(own, known, assume_unique=True))
            found.append(100 * common >= percent * (len(own) + len(known) - common))
        return pa.array(found, pa.bool_())

    pairs = side(pairs)
    first, second = (texts.select(F.col("set_id").alias(end), F.col("text").alias(f"text_{end}")) for end in "ab")
    both = first.join(pairs, "a").join(second.join(pairs.select("b"), "b", "left_semi"), "b")
    return both.filter(F.arrow_udf(similar, "boolean")("text_a", "text_b")).select("a", "b")


def candidate_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of a row and a chosen row with the same shingle that may be linked. Pairs
    already in one component are left out."""
    chosen = rows.filter("chosen").select(
        "shingle", *(F.col(c).alias(f"{c}_b") for c in ("set_id", "root", "n", "longest")))
    return (rows.join(chosen, "shingle")
            .filter("root != root_b and n <= longest_b and n_b <= longest")
            .filter("not chosen or set_id < set_id_b")
            .select(F.least("set_id", "set_id_b").alias("a"), F.greatest("set_id", "set_id_b").alias("b"))
            .distinct())


def joined_prefixes(texts: DataFrame, shingles: int, folder: str, percent: int) -> DataFrame:
    """The rows ``(shingle, set_id, n, longest, rank)`` over which sets can find each other.

    If a shingle at position i of a set is the first that it has in common with another,
    at most n - i are common. That bounds how long the other set may be (``longest``).
    Rows for which no set of a fitting length has the shingle are dropped. Texts to which
    many others are similar have few shingles of their own: they are the best centres.
    """
    rows = written(rarest_shingles(texts, shingles, percent).select(
        "shingle", "set_id", "n", F.expr(f"int((n - at) * {100 + percent}L div {percent} - n)").alias("longest"),
        F.struct("share", "n", "set_id").alias("rank")), folder, "prefixes")
    lengths = written(rows.groupBy("shingle", "n").agg(F.max("longest").alias("longest"), F.count("*").alias("sets")),
                      folder, "lengths")
    others = lengths.groupBy("shingle").agg(F.collect_list(F.struct("n", "longest", "sets")).alias("others")).filter(
        "size(others) > 1 or others[0].sets > 1")
    fits = F.exists("others", lambda o: (o["n"] <= F.col("longest")) & (F.col("n") <= o["longest"])
                    & ((o["n"] != F.col("n")) | (o["sets"] > 1)))
    return written(rows.join(F.broadcast(others) if is_small(lengths, 16 << 20) else others, "shingle")
                   .filter(fits).drop("others"), folder, "fitting")


def extended(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links. Only the new links are followed, between the roots
    that their ends had before."""
    known = side(roots)
    for end in ("a", "b"):
        links = links.join(known.withColumnRenamed("node", end), end, "left").withColumn(
            end, F.coalesce("root", end)).drop("root")
    joined = connected(links, new_work_dir(roots.sparkSession, "components"))
    above = side(joined.select(F.col("node").alias("root"), F.col("root").alias("above")))
    moved = roots.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root"))
    return moved.union(joined.join(known.select("node"), "node", "left_anti"))


def different_texts(docs: DataFrame, possible: DataFrame, folder: str) -> DataFrame:
    """``set_id, text``: one text for each row ``(set_id, text_id, id)`` of ``possible``.

    Texts are only moved between tasks if whole rows of the documents are repeated."""
    chosen = side(possible.select("set_id", F.col("text_id").alias("chosen"), "id"))
    texts = written(docs.join(chosen, (F.xxhash64("text") == F.col("chosen")) & F.col("doc_id").eqNullSafe(F.col("id")))
                    .select("set_id", "text"), folder, "texts")
    if texts.count() == possible.count():
        return texts
    return written(texts.dropDuplicates(["set_id"]), folder, "different-texts")


def linked_sets(docs: DataFrame, stored: DataFrame, folder: str, percent: int) -> DataFrame:
    """Components ``(node, root)`` of the different shingle sets that have links."""
    possible = written(stored.filter("possible").groupBy("set_id").agg(
        F.min(F.struct("text_id", "doc_id", "n_shingles")).alias("first")).select(
        "set_id", "first.text_id", F.col("first.doc_id").alias("id"), "first.n_shingles"), folder, "possible")
    texts = different_texts(docs, possible, folder)
    shingles = possible.agg(F.sum("n_shingles")).first()[0] or 0
    rows = joined_prefixes(texts, shingles, folder, percent).withColumn("root", F.col("set_id"))
    tested: list[DataFrame] = []
    roots = docs.sparkSession.createDataFrame([], "node bigint, root bigint")
    step = 0
    while True:
        most = CENTRES << GROWTH * step
        parts = (rows.groupBy("shingle", "root").agg(F.count("*").alias("sets"), F.max("rank").alias("rank"))
                 if step else rows.withColumn("sets", F.lit(1).cast("bigint")))
        groups = written(parts.groupBy("shingle").agg(
            F.count("*").alias("parts"), F.sum("sets").alias("size"),
            F.max(F.struct("sets", "rank", "root")).alias("main")).filter("parts > 1").select(
            "shingle", "size", F.col("main.root").alias("main"), F.col("main.rank.set_id").alias("centre"),
            (F.col("size") - F.col("main.sets")).alias("outside")), folder, f"groups-{step}")
        if groups.isEmpty():
            return roots
        rows = rows.join(side(groups), "shingle")
        if step == 0:
            rows = rows.withColumn("chosen", F.expr(f"set_id = centre or size <= {CENTRES}"))
        else:  # sets outside the largest component of their group, more of them each time
            outside = Window.partitionBy("shingle").orderBy(F.col("rank").desc())
            next_ones = (rows.filter("root != main").select("shingle", "set_id", "rank")
                         .withColumn("place", F.row_number().over(outside))
                         .filter(F.col("place") <= most).select("shingle", "set_id", F.lit(True).alias("chosen")))
            rows = rows.join(side(written(next_ones, folder, f"centres-{step}")), ["shingle", "set_id"], "left").withColumn(
                "chosen", F.coalesce("chosen", F.lit(False)))
        pairs = candidate_pairs(rows)
        for earlier in tested:
            pairs = pairs.join(side(earlier), ["a", "b"], "left_anti")
        tested.append(written(pairs, folder, f"pairs-{step}"))
        links = written(verified(tested[-1], texts, percent), folder, f"links-{step}")
        roots = written(extended(roots, links) if step else connected(links, f"{folder}/components"), folder, f"roots-{step}")
        if groups.filter(F.col("outside") > most if step else F.col("size") > CENTRES).isEmpty():
            return roots  # whatever was apart has been compared with its whole group
        step += 1
        rows = written(rows.filter("not chosen").select("shingle", "set_id", "n", "longest", "rank").join(
            side(roots.select(F.col("node").alias("set_id"), "root")), "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id")), folder, f"rows-{step}")


def group_members(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Every document as ``doc_id, text_id, n_shingles, root``; near duplicates have one
    root, and texts without words none."""
    folder = new_work_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    stored = written(screened(docs, folder, percent), folder, "screened")
    roots = linked_sets(docs, stored, folder, percent)
    return stored.select("doc_id", "text_id", "n_shingles", "set_id").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "text_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))


def first_of_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_id, copies``: the document with the smallest id of each group, and
    how many rows are equal to it. Null ids come last; texts without words are each a
    group of their own. ``text_id`` is the hash of the text, where null counts as empty."""
    different = group_members(docs, percent).groupBy("root", "doc_id", "text_id").agg(F.count("*").alias("copies"))
    columns = ("doc_id", "text_id", "copies")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), *columns)).alias("first")
    return different.filter("root is not null").groupBy("root").agg(first).select(
        *(F.col(f"first.{c}") for c in columns)).union(different.filter("root is null").select(*columns))


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Every document with ``n_shingles`` and ``component_id``, the smallest id that can
    be reached over links, its own included.

    Texts without words (null and empty ones too) are linked with nothing. Repeated rows
    get one row each. Null ids are ignored when the smallest is sought. Other columns are
    dropped.
    """
    members = group_members(docs, percent)
    smallest = (members.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest")))
    return members.join(smallest, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
