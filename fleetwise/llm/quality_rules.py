"""Quality rules: plain text statistics, then a hashed n-gram log-likelihood ratio between trusted and raw text.

Every step is a Spark column expression or aggregation.

The n-grams are each whole word, and the characters around each gap between words: the last two of a
word, the gap, and the first of the next word. Together they take in every character of a text. Those
around gaps tell running prose from tables, shouting and symbol noise whatever the words are. Hashed into a
fixed number of buckets, their counts give two multinomials, one from documents trusted to be good
and one from all documents. A document's score is the sum over its n-grams of the logarithm of
trusted over raw probability, per word, so length does not matter; all documents at or above one fixed
threshold are kept.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 12
THRESHOLD = -0.1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SPACE = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than space and the control characters 0x09 to 0x0D."""
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` lie in a run of three that occurs twice or more, the first time included.

    Arrays that a later step looks into get a column of their own first: inside a lambda Spark would
    build them anew for every element.
    """
    window = F.transform(F.sequence(F.lit(0), F.size("words") - 3),
                         lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    df = df.withColumn("windows", F.when(F.size("words") > 3, window))
    repeated = F.size("windows") > F.size(F.array_distinct("windows"))
    # In order of their hash, equal windows are neighbours.
    df = df.withColumn("ordered", F.when(repeated, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("ordered", lambda x, k: (
        F.coalesce(x["h"] == F.get("ordered", k - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("ordered", k + 1)["h"], F.lit(False))))
    # Each covers three words, less those that the next one covers too.
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(3))).alias("n"), i.alias("last")))["n"]
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows", "ordered")


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Word and line statistics of the column ``text``, which must not be null, and the verdict of the plain rules."""
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = with_repeated_words(docs.withColumns({"words": words(F.col("text")), "lines": lines})).select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE + "+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words")
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _buckets(grams: Column, buckets: int) -> Column:
    return F.transform(grams, lambda gram: F.pmod(F.xxhash64(gram), F.lit(buckets)).cast("int"))


def gap_grams(text: Column, buckets: int = BUCKETS) -> Column:
    """The bucket of the n-gram around each gap between words, in order."""
    # The next word's first letter is only looked at, since a word of one letter begins the next n-gram with it.
    found = F.regexp_extract_all(text, F.lit(rf"(?=([^\x20\x09-\x0D]{{1,2}}{SPACE}+[^\x20\x09-\x0D]))[^\x20\x09-\x0D]{{1,2}}{SPACE}+"), F.lit(1))
    return _buckets(found, buckets)


def text_grams(text: Column, buckets: int = BUCKETS) -> Column:
    """The bucket of each n-gram of a text: its words, then its gaps."""
    return F.concat(_buckets(words(text), buckets), gap_grams(text, buckets))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """The logarithm of trusted over raw probability for each bucket.

    Raw counts cover all documents, trusted counts all those whose ``doc_id`` is in ``trusted``. That list may be of any
    length, so Spark chooses how to join it. Counts start at one, so a bucket that was never seen is neutral.
    """
    good = trusted.select("doc_id").distinct().withColumn("good", F.lit(1))
    marked = docs.where("text IS NOT NULL").select("doc_id", "text").join(good, "doc_id", "left")
    # An inner explode would have Spark test for empty arrays first, and so compute them twice.
    grams = marked.select("good", F.explode_outer(text_grams(F.col("text"), buckets)).alias("bucket"))
    raw, good = [1] * buckets, [1] * buckets
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count("good").alias("good"))
    for row in counts.where("bucket IS NOT NULL").collect():
        raw[row["bucket"]] += row["n"]
        good[row["bucket"]] += row["good"]
    total = math.log(sum(raw)) - math.log(sum(good))
    return [math.log(g) - math.log(r) + total for g, r in zip(good, raw)]


def _judged(texts: DataFrame, ratios: list[float], threshold: float) -> DataFrame:
    """Add statistics, ``score`` and ``kept`` to rows whose ``text`` is not null."""
    # A constant of fixed size, so each task looks its buckets up in place.
    ratio = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    scored = with_text_statistics(texts).withColumn("grams", text_grams(F.col("text")))
    total = F.aggregate("grams", F.lit(0.0), lambda s, bucket: s + F.get(ratio, bucket))
    return (scored.withColumn("score", F.round(total / F.greatest("n_words", F.lit(1)), 6))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)).drop("grams"))


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Judge every document; ``kept`` is false if the plain rules fail or the score is below ``threshold``.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``score`` and ``kept``. Without any trusted documents every n-gram
    is neutral and only the plain rules decide. A null text counts as empty: it has no words and fails. Ids may
    be null or repeated; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _judged(texts, log_ratios(docs, trusted), threshold).drop("text")


def keep_good_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    texts = docs.select(F.struct(*docs.columns).alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    # Spark would move a plain filter below the steps that build the verdict and inline them into each other. It does
    # not move one on the output of an explode.
    judged = _judged(texts, log_ratios(docs, trusted), threshold)
    return judged.select("document", F.explode(F.array("kept")).alias("stays")).where("stays").select("document.*")


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that reviewers marked as good."""
    return spark.read.parquet(os.path.join(sf_dir, "labels.parquet")).where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return apply_quality_rules(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")), trusted_documents(spark, sf_dir))
