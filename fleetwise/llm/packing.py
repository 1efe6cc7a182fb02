"""Packing documents into as few fixed-length training sequences as possible.

Whole documents are kept together; only those longer than a sequence are cut. What is left to
decide -- which shorter pieces share a sequence -- is solved by a grouping genetic algorithm on
islands: cells of a few thousand pieces each evolve on several islands at once, whose best
packings migrate to the next island between epochs. Documents with a training order are packed
with others from the same stretch of it, and their sequences are numbered in that order.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwise.llm.tokens import shared_encoder, tokenizer_path
from fleetwise.session import store_for_run

CELL = 4096
ISLANDS, EPOCHS = 2, 2
MOST_TASKS = 10_000
POPULATION, GENERATIONS = 4, 6
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = _PIECES + ", place long"
_BEST = "cell long, island int, lengths array<int>, bins array<int>, arrived array<int>"


def _loads(bins: list[list[int]], lengths: list[int]) -> list[int]:
    """How full each bin is."""
    length = lengths.__getitem__
    return [sum(map(length, items)) for items in bins]


def best_fit(order: list[int], lengths: list[int], capacity: int, bins: list[list[int]]) -> list[list[int]]:
    """Put items, in the order given, each into the fullest bin with room for it; ``bins`` is extended in place."""
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = 0
    for i, load in enumerate(_loads(bins, lengths)):
        space = capacity - load
        by_space[space].append(i)
        filled |= 1 << space
    for k in order:
        length = lengths[k]
        fitting = filled >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            i = by_space[space].pop()
            if not by_space[space]:
                filled ^= 1 << space
            bins[i].append(k)
        else:
            space, i = capacity, len(bins)
            bins.append([k])
        by_space[space - length].append(i)
        filled |= 1 << (space - length)
    return bins


def crossover(mother: list[list[int]], father: list[list[int]], lengths: list[int], capacity: int,
              rng: random.Random) -> list[list[int]]:
    """Inject the father's best-filled bins into the mother's packing.

    The mother's bins that hold any injected item go; their other items are displaced and best-fit anew, longest first.
    """
    fill = [(load, rng.random(), i) for i, load in enumerate(_loads(father, lengths))]
    full = sorted(fill, reverse=True)[:max(1, len(father) * rng.randint(2, 6) // 10)]
    child = [list(father[i]) for _, _, i in full]
    injected = set(chain.from_iterable(child))
    displaced = []
    for items in mother:
        if injected.isdisjoint(items):
            child.append(list(items))
        else:
            displaced += [k for k in items if k not in injected]
    # The emptiest bins are dissolved as well: only they can free a whole sequence.
    loads = _loads(child, lengths)
    by_load = sorted(range(len(child)), key=loads.__getitem__, reverse=True)
    child = [child[i] for i in by_load]
    for _ in range(min(len(child) // 2, rng.randint(1, 4))):
        displaced += child.pop()
    displaced.sort()
    displaced.sort(key=lengths.__getitem__, reverse=True)
    return best_fit(displaced, lengths, capacity, child)


def evolve(lengths: list[int], capacity: int, seed: int, arrived: list[list[list[int]]] = (),
           population: int = POPULATION, generations: int = GENERATIONS) -> list[list[int]]:
    """The best packing that one island finds in one epoch; it ends early at the smallest number of bins possible."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)

    def cost(bins: list[list[int]]) -> tuple[int, int]:
        return len(bins), -sum([load * load for load in _loads(bins, lengths)])

    packings = [(cost(bins), bins) for bins in arrived]
    while len(packings) < population and not (packings and min(packings)[0][0] <= least):
        # The first packing is best-fit decreasing; the others start from slightly shuffled orders.
        blur = 0.05 * capacity * len(packings)
        order = sorted(range(len(lengths)), key=lambda k: -lengths[k] + blur * rng.random())
        bins = best_fit(order, lengths, capacity, [])
        packings.append((cost(bins), bins))
    for _ in range(generations * population):
        packings.sort()
        if packings[0][0][0] <= least or len(packings) < 2:
            break
        mother, father = rng.sample(packings[:max(2, population // 2 + 1)], 2)
        child = crossover(mother[1], father[1], lengths, capacity, rng)
        packings = packings[:population - 1] + [(cost(child), child)]
    return min(packings)[1]


def _bins(numbers: list[int]) -> list[list[int]]:
    """Bins as lists of items, from each item's bin number."""
    bins: list[list[int]] = [[] for _ in range(max(numbers) + 1)]
    for k, i in enumerate(numbers):
        bins[i].append(k)
    return bins


def cut_documents(docs: DataFrame, capacity: int, tokenizer: str | None = None, end_id: int = 2, order: str | None = None) -> DataFrame:
    """Encode every text and cut it into pieces of at most ``capacity`` ids, the end id included.

    Of a longer document the first piece takes the odd rest, so all others are full. Each piece has its
    document's value of the column ``order`` as ``place``, null without one.
    """
    vocabulary = tokenizer_path(tokenizer)
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text, place in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = encode(text.as_py() or "") + end
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    length = (n - start) % capacity or capacity
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), place))
                    start, piece = start + length, piece + 1
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32", "place"])

    place = F.lit(None) if order is None else F.col(order)
    return docs.select("doc_id", "text", place.cast("long").alias("place")).mapInArrow(pieces, _PLACED)


def deal_at_random(pieces: DataFrame, capacity: int, cell: int = CELL) -> DataFrame:
    """Number pieces in ``place``, in no set order, and deal those shorter than ``capacity`` at random into cells of about ``cell``."""
    numbered = store_for_run(pieces.withColumn("place", F.monotonically_increasing_id()), "packing-pieces")
    cells = max(1, round(numbered.where(F.col("length") < capacity).count() / cell))
    return numbered.withColumn("cell", F.when(F.col("length") < capacity, F.floor(F.rand(seed=11) * cells)))


def deal_in_order(pieces: DataFrame, capacity: int, cell: int = CELL) -> DataFrame:
    """Number pieces anew in the order of ``place``; cells are consecutive stretches of about ``cell`` pieces shorter than ``capacity``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            short = np.cumsum(np.asarray(batch.column("length")) < capacity) + before
            before = int(short[-1]) if len(short) else before
            yield batch.append_column("short", pa.array(short, pa.int64()))

    n = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Texts are encoded once: finding the ranges reads all pieces too.
    ordered = (store_for_run(pieces, "packing-pieces").repartitionByRange(n, "place", "piece").sortWithinPartitions("place", "piece")
               .withColumn("place", F.monotonically_increasing_id()))
    numbered = store_for_run(ordered.mapInArrow(counted, _PLACED + ", short long"), "packing-order")
    # The upper bits of a place are the number of its partition.
    part = F.shiftright("place", 33)
    total, before = 0, []
    for row in numbered.groupBy(part.alias("part")).agg(F.max("short").alias("n")).orderBy("part").collect():
        before.append((row["part"], total))
        total += row["n"]
    starts = pieces.sparkSession.createDataFrame(before, "part long, before long")
    nth = F.col("before") + F.col("short") - 1
    return numbered.join(F.broadcast(starts), part == F.col("part")).withColumn(
        "cell", F.when(F.col("length") < capacity, F.floor(nth * max(1, round(total / cell)) / max(1, total)))).drop("part", "before", "short")


def pack_pieces(pieces: DataFrame, capacity: int, islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces dealt into cells, none longer than ``capacity``.

    Full pieces are sequences of their own. The others share sequences inside their cell, so that no document or
    source is ever gathered in one task; a cell loses at most about one sequence against a perfect packing.
    A sequence has the place of its longest piece as its id, so ids follow the order of the pieces.
    Rows with equal ids or null ids are packed like any others.
    """
    full = pieces.where(F.col("length") == capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.col("place").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    dealt = store_for_run(pieces.where(F.col("length") < capacity).groupBy("cell").agg(
        F.sort_array(F.collect_list(F.struct("length", "place", "doc_id", "piece", "start", "ids_crc32")), False).alias("items")),
        "packing-cells")
    cells = max(1, dealt.count())

    def epoch(seed: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    arrived = [_bins(x) for x in (row["bins"], row["arrived"]) if x]
                    best = evolve(row["lengths"], capacity, hash((row["cell"], row["island"], seed)), arrived)
                    row["bins"] = [0] * len(row["lengths"])
                    for i, items in enumerate(best):
                        for k in items:
                            row["bins"][k] = i
                    yield pa.RecordBatch.from_pylist([row], schema=batch.schema)
        return run

    none = F.lit(None).cast("array<int>")
    state = (dealt.select("cell", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                          F.col("items.length").cast("array<int>").alias("lengths"), none.alias("bins"), none.alias("arrived"))
             .repartition(min(cells * islands, MOST_TASKS), "cell", "island"))
    ring = Window.partitionBy("cell").orderBy("island")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for number in range(epochs):
        state = state.mapInArrow(epoch(number), _BEST)
        if number < epochs - 1:
            # A set number of tasks: Spark would join these few bytes into one, though each cell takes long to evolve.
            state = state.repartition(min(cells, MOST_TASKS), "cell").withColumn(
                "arrived", F.coalesce(F.lag("bins").over(ring), F.last("bins").over(whole)))
    best = state.groupBy("cell").agg(F.min_by("bins", F.struct(F.array_max("bins"), "island")).alias("bins"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends: dict[int, int] = {}
                places: dict[int, int] = {}
                for item, number in zip(row["items"], row["bins"]):
                    # Items come longest first.
                    item["sequence_id"] = places.setdefault(number, item.pop("place"))
                    item["offset"] = ends.get(number, 0)
                    ends[number] = item["offset"] + item["length"]
                yield pa.RecordBatch.from_pylist(row["items"], schema=_OUT)

    short = dealt.join(best, "cell").mapInArrow(placed, _PIECES + ", sequence_id long, offset long")
    return full.unionByName(short)


_OUT = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                  ("ids_crc32", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None, end_id: int = 2, order: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` token ids.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there, without gaps). With the name of a column that
    gives the training order in ``order``, sequences by ascending id follow it. A null or empty text is a
    piece of the end id alone; an empty table gives no rows; other columns are ignored.
    """
    pieces = cut_documents(docs, capacity, tokenizer, end_id, order)
    return pack_pieces(deal_at_random(pieces, capacity) if order is None else deal_in_order(pieces, capacity), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 token ids."""
    return pack_documents(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")))
