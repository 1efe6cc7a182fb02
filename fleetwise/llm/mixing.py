"""Interleaving data sources so that every stretch of the training order follows target weights.

Each source is cut into blocks of equal text size. A source with weight ``w`` must have its block
``k`` in a slot from ``k / w`` on and before ``(k + 1) / w``; slots are given out earliest deadline
first. No source is then ever a whole block ahead of or behind its weight, however long the corpus,
until the first one runs out. Weights are used as given, without rounding. One task writes the
schedule; it knows only the number of blocks of each source.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 50_000
ROWS_PER_BUCKET = 5_000


def schedule(weights: dict[str | None, float], blocks: dict[str | None, int]) -> Iterator[tuple[str | None, int]]:
    """The source and number of the block in each slot, earliest deadline first among the blocks released.

    Sources of weight 0 follow after all others.
    """
    exact = {s: Fraction(w) for s, w in weights.items()}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    parts = {s: int(w * scale) for s, w in exact.items()}
    total, names = sum(parts.values()), [s for s in parts if parts[s] and blocks.get(s)]
    done = [0] * len(names)
    waiting, released = [(0, i) for i in range(len(names))], []
    now = 0
    while waiting or released:
        if not released:
            # Sources that ran out leave gaps, which are passed over.
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, i = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(done[i] + 1) * total // parts[names[i]]), i))
        _, i = heapq.heappop(released)
        yield names[i], done[i]
        done[i] += 1
        now += 1
        if done[i] < blocks[names[i]]:
            heapq.heappush(waiting, (done[i] * total // parts[names[i]], i))
    for s in parts:
        if not parts[s]:
            yield from ((s, k) for k in range(blocks.get(s, 0)))


def _scheduled(weights: dict[str | None, float], blocks: dict[str | None, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            slots, first = schedule(weights, blocks), 0
            while rows := list(islice(slots, 50_000)):
                yield pa.record_batch([pa.array([s for s, _ in rows], pa.string()), pa.array([k for _, k in rows], pa.int64()),
                                       pa.array(range(first, first + len(rows)), pa.int64())], ["slot_source", "slot_block", "slot"])
                first += len(rows)
    return run


def tempered_weights(docs: DataFrame, temperature: float = 2.0) -> dict[str | None, float]:
    """Target weights between the sources' natural shares (temperature 1) and equal ones (high temperatures)."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("n")).collect()
    return {row["source"]: row["n"] ** (1 / temperature) for row in sizes}


def mix_sources(docs: DataFrame, weights: dict[str | None, float], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add the training order to documents: columns ``mix_slot`` and, within a slot, ``mix_place``.

    ``weights`` has a target weight for each source (null is a source of its own) and stays small: a mixture
    has few sources. Within a source the order is a fixed shuffle. Every row is placed once. When a source
    runs out, the others go on in their proportions. A text longer than a block takes the room of the blocks it
    covers. Null texts and ids, repeated rows and further columns are kept as they are; rows of
    sources without a weight are an error.
    """
    if not weights:
        return docs.withColumns({"mix_slot": F.lit(0).cast("long"), "mix_place": F.lit(0).cast("long")})
    spark = docs.sparkSession
    size = (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("long")
    keyed = docs.withColumns({"mix_size": size, "mix_key": F.xxhash64("doc_id", "text")})
    # Sums in two steps, over buckets of the shuffled order and then inside them, so that a large source is never in one task.
    totals = keyed.groupBy("source").agg(F.count("*").alias("n"), F.sum("mix_size").alias("size")).collect()
    if any(row["source"] not in weights for row in totals):
        raise ValueError("a source has no weight")
    buckets = max(1, math.ceil(sum(row["n"] for row in totals) / ROWS_PER_BUCKET))
    bucket = F.pmod(F.shiftright("mix_key", 20), F.lit(buckets))
    before = Window.partitionBy("mix_source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (keyed.groupBy(F.col("source").alias("mix_source"), bucket.alias("mix_bucket")).agg(F.sum("mix_size").alias("n"))
            .select("mix_source", "mix_bucket", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("mix_before")))
    # Each bucket gets the slots of the blocks that its rows start in.
    slots = spark.range(0, 1, 1, 1).mapInArrow(_scheduled(weights, {row["source"]: -(-row["size"] // block_chars) for row in totals}),
                                               "slot_source string, slot_block long, slot long")
    first, last = F.floor(F.col("mix_before") / block_chars), F.floor((F.col("mix_before") + F.col("n") - 1) / block_chars)
    sums = (sums.withColumn("mix_block", F.explode(F.sequence(first, last)))
            .join(slots, F.col("mix_source").eqNullSafe(F.col("slot_source")) & (F.col("mix_block") == F.col("slot_block")))
            .groupBy("mix_source", "mix_bucket", "mix_before").agg(F.sort_array(F.collect_list("slot")).alias("mix_slots")))
    inside = (Window.partitionBy("source", "mix_bucket").orderBy("mix_key", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = keyed.withColumn("mix_bucket", bucket).withColumn("mix_inside", F.coalesce(F.sum("mix_size").over(inside), F.lit(0)))
    joined = placed.join(sums.withColumnRenamed("mix_bucket", "mix_bucket_2"),
                         F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("mix_bucket") == F.col("mix_bucket_2")), "left")
    start = F.col("mix_before") + F.col("mix_inside")
    slot = F.get("mix_slots", (F.floor(start / block_chars) - first).cast("int"))
    return joined.select(*docs.columns, slot.cast("long").alias("mix_slot"), start.cast("long").alias("mix_place"))


def in_training_order(docs: DataFrame, weights: dict[str | None, float], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` in training order, across partitions and inside them, with a column ``training_place`` more.

    Stored files need not be read back in the order they were written, so later steps go by that column. No two rows share a value.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A slot holds one block of one source, and the rows that start in a block start at different characters.
    place = F.col("mix_slot") * block_chars + F.pmod("mix_place", F.lit(block_chars))
    return (mix_sources(docs, weights, block_chars).select(*docs.columns, place.alias("training_place"))
            .repartitionByRange(n, "training_place").sortWithinPartitions("training_place"))


def mixed_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training order of all documents, with sources weighted by the square root of their sizes."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "source", "text")
    return mix_sources(docs, tempered_weights(docs)).select(
        "doc_id", "source", F.length("text").alias("n_chars"), "mix_slot", "mix_place")
