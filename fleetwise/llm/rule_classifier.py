"""A quality classifier made of readable rules over text statistics.

A forest of shallow trees is grown on labelled documents. Each path in it, such as "few symbols and long
lines", becomes a rule. A logistic regression with lasso penalty gives most rules no weight; the others are
compiled into one Spark column expression that scores any number of documents without a model at hand.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.session import store_for_run

TREES, DEPTH, PENALTY = 12, 3, 0.002
THRESHOLD = 0.3

# Frequent short words of running English, German, French and Spanish text.
_FUNCTION_WORDS = ("the of and to in is that for was with as on be by it at this or are an "
                   "der die das und ist von mit für auf ein zu den le la les de des et un une en que est dans pour "
                   "el los las y es con por para no se")


def text_features(text: Column) -> dict[str, Column]:
    """Statistics of a text, none of which depends on who wrote it or in which language."""
    n_chars = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        """The share of characters that are not removed with ``pattern``."""
        return F.length(F.regexp_replace(text, pattern, "")) / n_chars

    function_words = "|".join(_FUNCTION_WORDS.split())
    n_words = F.length(F.regexp_replace(text, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w"))
    return {
        "log_chars": F.log1p(F.length(text)),
        "symbols": share(r"[^#*$%&|<>{}\[\]=_~^\\]+"),
        "marks": share(r"[^!?]+"),
        "stops": share(r"[^.,;:]+"),
        "capitals": share(r"\P{Lu}+"),
        "digits": share(r"[^0-9]+"),
        "lines": share(r"[^\n]+"),
        "word_length": n_chars / F.greatest(n_words, F.lit(1)),
        "function_words": F.regexp_count(text, F.lit(rf"(?<![^ \n])(?:{function_words})(?![^ \n.,])")) / F.greatest(n_words, F.lit(1)),
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions ``(feature, above, threshold)`` and its weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        holds = F.lit(True)
        for feature, above, threshold in self.conditions:
            holds = holds & ((F.col(feature) > threshold) if above else (F.col(feature) <= threshold))
        return holds

    def __str__(self) -> str:
        return " and ".join(f"{f} {'>' if above else '<='} {t:.4g}" for f, above, t in self.conditions) + f": {self.weight:+.3f}"


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and an intercept; the score is the logistic function of their sum."""

    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(node, names: list[str], path: tuple = ()) -> list[Rule]:
    """A rule for every node below the root of a fitted tree."""
    found = [Rule(path)] if path else []
    if node.subtreeDepth() == 0:
        return found
    feature, threshold = names[node.split().featureIndex()], float(node.split().threshold())
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        found += tree_rules(child, names, (*path, (feature, above, threshold)))
    return found


def fit_rules(examples: DataFrame, names: list[str], trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleModel:
    """Fit a rule model to rows with the feature columns ``names`` and a column ``label`` of 0 and 1.

    If all examples have one label, or there are none, the model has no rules and gives their share, 0.5 without any.
    """
    counts = {row["label"]: row["n"] for row in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return RuleModel((), math.log(share / (1 - share)))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(examples).select("features", F.col("label").cast("double"), *names)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7, maxBins=64).fit(vectors)
    rules = list(dict.fromkeys(rule for tree in forest._java_obj.trees() for rule in tree_rules(tree.rootNode(), names)))
    held = examples.select(F.col("label").cast("double"), *(r.holds().cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40).fit(held)
    weighted = [Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients) if w]
    return RuleModel(tuple(weighted), float(lasso.intercept))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher for good ones) and ``predicted``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. A fifth of the ids, by checksum, is held out: their labels
    are never used. Scores depend on the text alone; a null text counts as empty, and a null id as not held out.
    """
    text = F.coalesce("text", F.lit(""))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    features = text_features(F.col("text"))
    rows = store_for_run(docs.select("doc_id", text.alias("text")).select("doc_id", held_out.alias("held_out"), *(
        c.alias(name) for name, c in features.items())), "text-features")
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label"))
    examples = store_for_run(rows.where("NOT held_out").join(known, "doc_id").select("label", *features), "labelled-features")
    model = fit_rules(examples, list(features))
    return rows.select("doc_id", "held_out", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from reviewers' labels."""
    return score_quality(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")),
                         spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
