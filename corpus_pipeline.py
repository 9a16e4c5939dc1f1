"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that its predecessor kept, as a stored table, and
returns those to go on with; the last one returns the packed pieces. Rows keep all
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import tokenizer_path
from tidewater.llm.near_duplicates import first_of_groups
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality_model import fit, held_out, score_documents
from tidewater.llm.quality_rules import judge
from tidewater.llm.suffix_dedup import without_repeats
from tidewater.operators.enrich import is_small
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table


def passing_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return judge(docs, "__rules").filter("__rules.kept").drop("__rules")


def passing_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model finds rather good than bad.

    It learns from all labelled documents, since few bad ones get past the rules."""
    everything, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    net = fit(everything, labels, ~held_out(F.col("doc_id")))
    return score_documents(docs, net, "__score").filter("__score >= 0.5").drop("__score")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of repeated rows one stays. A document without an id stays only if it is the first
    of a group in which none has an id.
    """
    path = new_work_dir(spark, "kept-documents") + "/keys"
    first_of_groups(docs).select(F.struct("doc_id", "text_id").alias("__key"),
                                 (F.col("copies") > 1).alias("__repeated")).write.parquet(path)
    keys = spark.read.parquet(path)
    text_id = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    kept = docs.withColumn("__key", F.struct("doc_id", text_id.alias("text_id"))).join(
        F.broadcast(keys) if is_small(keys) else keys, "__key")
    once = kept.filter("not __repeated")
    repeated = kept.filter("__repeated").dropDuplicates(["__key", "text"])
    return once.unionByName(repeated).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier. Characters of which only some
    bytes are left go too; a document that consists of repetition stays as an empty one."""
    text = F.col("__cut.kept").cast("string")
    whole = F.when(F.is_valid_utf8(text), text).otherwise(
        F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit("")))
    cut = without_repeats(docs, "__cut").withColumn("text", whole)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences that hold the pieces of all documents."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", passing_rules),
    ("quality model", passing_model),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
