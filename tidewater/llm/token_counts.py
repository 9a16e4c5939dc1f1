"""Exact token totals for every context limit, from one histogram of lengths.

Documents are encoded once and counted by length. Sums over the longer lengths
then answer, for any context limit, how many tokens remain when documents are
truncated to it, how many documents are cut, and which share of documents fits.
The histogram has one row per distinct length, however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.bpe import encode_documents, tokenizer_path
from tidewater.llm.components import written
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table

LENGTHS_PER_SPAN = 1024


def length_histogram(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """``(n_tokens, documents)``: how many texts have each encoded length.

    Null and empty texts have length 0; every row counts, repeated ones too.
    """
    lengths = encode_documents(docs.withColumn("doc_id", F.lit(0)), vocabulary_path,
                               text_col=text_col, outputs=("n_tokens",))
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """For each length, taken as a context limit, what truncating to it means.

    ``documents`` have exactly this length and ``longer_documents`` are cut;
    ``kept_tokens`` remain of ``all_tokens``; ``share_fitting`` of the documents is
    no longer than the limit, so the first row reaching q holds the q-quantile.
    Sums run within spans of lengths, and the sums of later spans are added, so no
    task needs the whole histogram. An empty table gives no rows.
    """
    spans = histogram.select(
        "n_tokens", "documents", (F.col("n_tokens") * F.col("documents")).alias("tokens"),
        F.floor(F.col("n_tokens") / LENGTHS_PER_SPAN).alias("span"))
    sums = spans.groupBy("span").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = sums.select(
        "span", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(whole).alias("all_documents"), F.sum("t").over(whole).alias("all_tokens"))
    longer = (Window.partitionBy("span").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = spans.join(sums, "span").select(
        "n_tokens", "documents", "all_documents", "all_tokens",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("later_documents"))
        .alias("longer_documents"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("later_tokens"))
        .alias("longer_tokens"))
    return summed.select(
        "n_tokens", "documents", "longer_documents",
        (F.col("all_tokens") - F.col("longer_tokens")
         + F.col("n_tokens") * F.col("longer_documents")).alias("kept_tokens"),
        "all_tokens",
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("share_fitting"))


def token_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the documents for every context limit."""
    docs = read_table(spark, data_dir, "documents")
    # The totals read the histogram twice; stored, the documents are encoded once.
    histogram = written(length_histogram(docs, tokenizer_path()), new_work_dir(spark, "token-lengths"), "histogram")
    return totals_by_limit(histogram)
