"""Jobs over text lines: word counts, running word counts, line lengths, top
words, and the custom word partitioner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import text as ops
from tidewater.operators.partitioning import marker_partition, partition_by_rule
from tidewater.operators.sequence import DEFAULT_CHUNKING, Chunking
from tidewater.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word across all lines."""
    return ops.word_count(_lines(spark, data_dir))


def streaming_word_count(spark: SparkSession, data_dir: str,
                         chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """For every token, the running count of its word in (line, position) order."""
    return ops.running_word_count(_lines(spark, data_dir), chunking=chunking).select(
        "line_id", "pos", "word", "cnt")


def line_length_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's length in UTF-16 code units."""
    return ops.line_lengths(_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with bounded count error."""
    return ops.approx_top_words(_lines(spark, data_dir), k=k)


def custom_partition(spark: SparkSession, data_dir: str, marker: str = "hello",
                     n: int = 8) -> DataFrame:
    """Tokens placed by a user rule: words containing ``marker`` on partition 0,
    others spread by a stable hash over ``n`` partitions."""
    toks = ops.tokens(_lines(spark, data_dir))
    tagged = toks.withColumn("part", marker_partition(F.col("word"), marker, n,
                                                      [F.col("line_id"), F.col("pos")]))
    return partition_by_rule(tagged, "part", n).select("line_id", "pos", "word", "part")


# --- reference SQL (DuckDB) ------------------------------------------------------------
# Independent statements of what the jobs above return, over views named after
# the landed tables. Tests run them in DuckDB and compare with the Spark jobs.

_LINE_TOKENS_CTE = """
WITH f AS (
  SELECT line_id,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS words
  FROM text_lines),
t AS (SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, words[i] AS word
      FROM f, range(1, len(words) + 1) AS r(i))
"""

WORD_COUNTS_SQL = _LINE_TOKENS_CTE + "SELECT word, count(*) AS cnt FROM t GROUP BY word"

RUNNING_WORD_COUNTS_SQL = _LINE_TOKENS_CTE + """
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt FROM t
"""

LINE_UTF16_LENGTHS_SQL = """
SELECT line_id, CAST(length(line) + length(regexp_replace(line, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))
       AS INTEGER) AS length
FROM text_lines
"""
