"""Word counting over text lines.

Lines are split at single spaces with ``String.split`` semantics; words compare
exactly (no case folding or normalisation) and the empty word counts.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import java_split, utf16_length
from tidewater.operators.sequence import DEFAULT_CHUNKING, Chunking, Measure, running


def tokens(lines: DataFrame, line_col: str = "line", id_col: str = "line_id",
           sep: str = " ") -> DataFrame:
    """One row per token: ``id_col``, ``pos`` (0-based) and ``word``."""
    return lines.select(id_col, F.posexplode(java_split(line_col, sep)).alias("pos", "word"))


def word_count(lines: DataFrame, line_col: str = "line", sep: str = " ") -> DataFrame:
    """Final count per word. Partial counts are combined before the shuffle, so a
    very frequent word costs no more than any other."""
    words = lines.select(F.explode(java_split(line_col, sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(lines: DataFrame, line_col: str = "line", id_col: str = "line_id",
                       sep: str = " ", chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Per token, the number of occurrences of its word up to and including it in
    (line, position) order. Chunked on the line id, so a frequent word is counted
    by many tasks."""
    toks = tokens(lines, line_col, id_col, sep)
    return running(toks, ["word"], [id_col, "pos"], {"cnt": Measure("count", F.lit(1))},
                   chunking=chunking)


def line_lengths(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Length of each line in UTF-16 code units."""
    return lines.select(id_col, utf16_length(line_col).alias("length"))


# --- approximate top words -----------------------------------------------------

def _partition_summary(capacity: int):
    """Exact counts within one partition, truncated to the ``capacity`` largest.

    Counts are merged batch by batch, so memory holds the partition's distinct
    words, not its tokens.
    """

    def merge(tables: list[pa.Table]) -> pa.Table:
        out = pa.concat_tables(tables).group_by("word", use_threads=False).aggregate([("cnt", "sum")])
        return out.rename_columns(["word" if n == "word" else "cnt" for n in out.column_names])

    def summarise(batches):
        counted = None
        pending: list[pa.Table] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vc = pc.value_counts(batch.column(0))
            pending.append(pa.table({"word": vc.field("values"), "cnt": vc.field("counts").cast(pa.int64())}))
            if len(pending) >= 16:
                counted = merge(([counted] if counted is not None else []) + pending)
                pending = []
        if pending:
            counted = merge(([counted] if counted is not None else []) + pending)
        if counted is None:
            return
        keep = pc.array_sort_indices(counted.column("cnt"), order="descending")[:capacity]
        yield from counted.take(keep).select(["word", "cnt"]).to_batches()

    return summarise


def approx_top_words(lines: DataFrame, k: int = 20, epsilon: float = 0.001,
                     line_col: str = "line", sep: str = " ") -> DataFrame:
    """The ``k`` most frequent words with counts at most ``epsilon * total`` too low.

    Each partition counts its tokens exactly and keeps only its
    ``ceil(1/epsilon)`` most frequent words; a dropped word had at most
    ``total_p / (capacity + 1)`` occurrences there, so summed over partitions the
    underestimate is below ``epsilon * total``. Only the kept summaries are
    shuffled, whatever the vocabulary size.
    """
    capacity = int(1 / epsilon) + 1
    words = lines.select(F.explode(java_split(line_col, sep)).alias("word"))
    summaries = words.mapInArrow(_partition_summary(capacity), "word string, cnt long")
    merged = summaries.groupBy("word").agg(F.sum("cnt").alias("est_count"))
    return merged.orderBy(F.col("est_count").desc(), F.col("word")).limit(k)
