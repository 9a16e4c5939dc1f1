"""URL filtering: a short list of host and path rules, and a model for the rest.

URLs that a rule fits are the labelled examples. From them, gradient-boosted trees
learn how blocked URLs look: length, depth, share of digits, entropy of the
characters, number of parameters, and how often the host's last label was blocked.
The trees then judge the URLs that no rule fits. Feature extraction, training and
scoring all run inside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.enrich import lookup_join
from tidewater.sources.tables import read_table

#: (verdict, host and path prefix). A rule covers the host and all its subdomains.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
#: Different labelled URLs used to fit the trees: those with the smallest hashes, so the
#: choice depends on neither order, partitions nor copies. Suffix statistics use all labelled URLs.
MAX_TRAINING_URLS = 20_000
FEATURES = ("length", "depth", "digit_ratio", "entropy", "parameters", "suffix_blocked")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash sign."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, else null."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                         ).otherwise(fitting)
    return fitting


def lexical_features(url: Column, path: Column) -> dict[str, Column]:
    n = F.length(url)
    counts = F.transform(F.array_distinct(F.split(url, "")),
                         lambda c: (n - F.length(F.replace(url, c, F.lit("")))).cast("double"))
    entropy = F.aggregate(counts, F.lit(0.0), lambda a, x: a + F.when(x > 0, x * F.log2(x / n)).otherwise(0.0))
    return {"length": n, "depth": F.regexp_count(path, F.lit("/[^/]")),
            "digit_ratio": F.when(n > 0, F.regexp_count(url, F.lit("[0-9]")) / n),
            "entropy": F.when(n > 0, -entropy / n),
            "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*="))}


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id",
                url_col: str = "url", max_training_urls: int = MAX_TRAINING_URLS) -> DataFrame:
    """Judge every URL: ``id_col, host, path, rule, verdict, blocked_score``.

    A null URL, or one without ``://``, has an empty host and path and is judged by
    the model as an empty text. When the labelled URLs all have one verdict, there is
    nothing to learn and the rest gets that verdict; without any, it is allowed.
    Other columns are dropped; repeated rows are judged each.
    """
    text = F.coalesce(F.col("url"), F.lit(""))
    parsed = (pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
              .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
              .withColumns({"match": matching_rule(F.col("host"), F.col("path"), rules),
                            "suffix": F.substring_index("host", ".", -1)}))
    labelled = parsed.filter("match is not null").withColumn(
        "label", (F.col("match.verdict") == "block").cast("double"))
    labels = {r["label"] for r in labelled.select("label").distinct().collect()}
    result = [F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule")]
    if len(labels) < 2:
        other = "block" if labels == {1.0} else "allow"
        return parsed.select(*result, F.coalesce("match.verdict", F.lit(other)).alias("verdict"),
                             F.lit(float(other == "block")).alias("blocked_score"))
    suffixes = labelled.groupBy("suffix").agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"))
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def featured(df: DataFrame) -> DataFrame:
        joined = lookup_join(df.withColumns(lexical_features(text, F.col("path"))), suffixes, "suffix")
        return assemble.transform(joined.withColumns(
            {c: F.coalesce(F.col(c).cast("double"), F.lit(0.5 if c == "suffix_blocked" else 0.0))
             for c in FEATURES}))

    different = labelled.select("url", "path", "suffix", "label").distinct()
    examples = different.orderBy(F.xxhash64("url"), "url").limit(max_training_urls)
    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=7, checkpointInterval=-1)
    model = trees.fit(featured(examples).select("label", "features"))
    predicted = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    model.setProbabilityCol("chances")
    return model.transform(featured(parsed)).select(
        *result, F.coalesce("match.verdict", predicted).alias("verdict"),
        vector_to_array("chances")[1].alias("blocked_score"))


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return filter_urls(read_table(spark, data_dir, "pages"))
