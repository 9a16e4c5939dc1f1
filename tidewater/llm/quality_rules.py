"""Quality rules whose thresholds follow the data, per language and source.

Each document gets a few counts: words, symbols, repeated lines, words inside
repeated passages. Two plain rules reject the hopeless cases, texts that are too
short or mostly repetition. The other limits are not fixed numbers: quantile
sketches of each rate are kept per language and source, and a document is rejected
when it lies far outside the usual range of its own group. The sketches are also merged
per language and over everything, and a group's thresholds lean on those of its language
the more, the fewer documents it has. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.enrich import lookup_join
from tidewater.session import shared_dir
from tidewater.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
#: The thresholds of the wider group weigh as much as this many documents of the group itself.
PRIOR_DOCUMENTS = 20
#: Limits lie this many interquartile ranges above the upper quartile. Both are taken
#: from the lower half, as if the upper one mirrored it: up to half of a group may be
#: junk without moving its limit out of reach.
FENCE = 8
#: Rates, with the least interquartile range assumed for each, so that groups whose
#: documents are all alike do not reject the first one that differs a little.
LEAST_RANGE = {"symbols_per_letter": 0.005, "letters_per_word": 0.75, "repeated_line_share": 0.04}


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once per row, for use in functions of arrays."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs more than once."""
    def covered(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(pairs, lambda p: F.array_sort(F.transform(
            F.filter(p, lambda x, k: (x["h"] == F.get(p, k + 1)["h"])
                     | ((k > 0) & (x["h"] == F.get(p, F.greatest(k - 1, F.lit(0)))["h"]))),
            lambda x: x["i"])))
        begin = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(starts, begin, lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"])

    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        return F.when(last < 1, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(
        windows(hashes), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
        .otherwise(covered(w))))


def text_counts(text: Column) -> Column:
    """The counts of one text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                        lambda x: F.xxhash64(x))
    return _let(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(
            F.array_distinct(x))).cast("long").alias("again"))).alias("lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))


def _rates(counts: str) -> dict[str, Column]:
    c = F.col(counts)
    some = c["n_words"] > 0
    return {"symbols_per_letter": F.when(some, c["n_symbols"] / c["word_chars"]),
            "letters_per_word": F.when(some, c["word_chars"] / c["n_words"]),
            "repeated_line_share": F.when(some, c["lines"]["again"] / c["lines"]["all"])}


def group_thresholds(counted: DataFrame, counts: str = "counts") -> DataFrame:
    """Upper limits of each rate for every ``(lang, source)``, as column ``limits``.

    The key is one struct, so null languages and sources are groups of their own.
    """
    rates = _rates(counts)
    shared_dir(counted.sparkSession)
    # One small row per group, stored so that the texts are not counted again for each merge.
    own = counted.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r.cast("double")).alias(k) for k, r in rates.items())).checkpoint()
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(k).alias(k) for k in rates)]
    by_lang = own.groupBy("lang").agg(*merged)
    overall = own.agg(*merged)

    def limits(df: DataFrame, name: str, *keys: str) -> DataFrame:
        def limit(rate: str) -> Column:
            q = [F.when(F.kll_sketch_get_n_double(rate) > 0, F.kll_sketch_get_quantile_double(rate, F.lit(x)))
                 for x in (0.25, 0.5)]
            half = q[1] - q[0]
            return q[1] + half + FENCE * F.greatest(2 * half, F.lit(LEAST_RANGE[rate]))
        return df.select(*keys, F.col("n").alias(f"{name}_n"),
                         F.struct(*(limit(r).alias(r) for r in rates)).alias(name))

    joined = (limits(own, "own", "lang", "source")
              .join(limits(by_lang, "of_lang", F.col("lang").alias("l")), F.col("lang").eqNullSafe(F.col("l")))
              .join(F.broadcast(limits(overall, "of_all"))))  # one row

    def blend(n: str, narrow: Column, wide: Column) -> Column:
        return F.coalesce((F.col(n) * narrow + PRIOR_DOCUMENTS * wide) / (F.col(n) + PRIOR_DOCUMENTS), narrow, wide)

    return joined.select(F.struct("lang", "source").alias("group"), F.struct(*(
        blend("own_n", F.col("own")[r], blend("of_lang_n", F.col("of_lang")[r], F.col("of_all")[r])).alias(r)
        for r in rates)).alias("limits"))


def judge(docs: DataFrame, verdict: str = "verdict") -> DataFrame:
    """Add a struct with the counts, ``base_failed``, ``outlier`` and ``kept``.

    All rows and columns stay; an input column named like ``verdict`` is replaced.
    Null texts count as empty and fail the plain rules.
    """
    counted = docs.withColumn(verdict, text_counts(F.col("text").cast("string")))
    with_group = counted.withColumn("__group", F.struct("lang", "source"))
    limits = group_thresholds(counted.select("lang", "source", verdict), verdict)
    judged = lookup_join(with_group, limits.select(F.col("group").alias("__group"),
                                                   F.col("limits").alias("__limits")), "__group")
    c = F.col(verdict)
    failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])
    outlier = F.coalesce(reduce(lambda a, b: a | b, (
        F.coalesce(rate > F.col("__limits")[name], F.lit(False))
        for name, rate in _rates(verdict).items())), F.lit(False))
    # ``least`` stands for "and": Spark would split that, and count texts again to filter early.
    return judged.withColumn(verdict, F.struct(
        *(c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_repeat_words")),
        c["lines"]["again"].alias("n_dup_lines"), failed.alias("base_failed"), outlier.alias("outlier"),
        F.least(~failed, ~outlier).alias("kept"))).drop("__group", "__limits")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    v = F.col("verdict")
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", *(v[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                            "n_repeat_words", "base_failed", "kept")))
