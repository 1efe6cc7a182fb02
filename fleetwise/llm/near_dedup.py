"""Near-duplicate documents: SetSketch candidates, likelihood estimates, and links confirmed on full shingle sets.

A document's sketch has registers with the smallest of exponentially distributed hashes of its shingles, on a finely
spaced exponential scale. Sketches of parts merge by taking the larger register, and equal registers are as frequent
as common shingles. Documents that agree in a whole band of registers become candidates; a maximum-likelihood
estimate from both sketches drops clear misses; the others are compared on their full sets.

In each band bucket all members are compared with the one that shares most buckets overall, which is usually the original that
the others were edited from. What then is still apart in a bucket is searched in full: every pair of members from different
components whose sketches do not rule it out is compared on the full sets, inside the bucket's task, so no row is made per pair.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm.blocks import hashed_words, mix, shingles, text_blocks
from fleetwise.operators.components import connected_components
from fleetwise.session import store_for_run

BANDS, ROWS = 30, 4
REGISTERS = BANDS * ROWS
SCALE = 1.001
_OFFSET = 20_000
SLACK = 0.18
CROWD = 1_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each lower-cased text as sorted 64-bit hashes, and where each text's begin.

    The top 12 bits number the texts of the block while sorting, so sets compare on the other 52.
    """
    out, ends = [], [0]
    for first in range(0, len(texts), 4096):
        part = texts.slice(first, 4096)
        values, offsets = shingles(*hashed_words(part, lower=True), width)
        owner = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(offsets))
        keyed = np.sort((owner << np.uint64(52)) | (values >> np.uint64(12)))
        if len(keyed):
            keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])]
        numbers = keyed >> np.uint64(52)
        ends += (np.searchsorted(numbers, np.arange(len(part), dtype=np.uint64), "right") + ends[-1]).tolist()
        out.append(keyed & np.uint64(2**52 - 1))
    return np.concatenate(out) if out else np.zeros(0, np.uint64), np.array(ends)


def sketches(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SetSketch registers of each set, as unsigned 16-bit levels.

    Each element has a series of points at exponential distances, each in a register of its own hash; a register keeps its first
    point over all elements. Points beyond a bound are not generated; sets with an empty register get a wider one.
    """
    sizes = np.diff(offsets)
    first = np.full((len(sizes), REGISTERS), np.inf)
    flat, todo, slack = first.reshape(-1), np.flatnonzero(sizes), 2.5
    while len(todo):
        chosen = np.zeros(len(sizes), bool)
        chosen[todo] = True
        owner = np.repeat(np.arange(len(sizes)), sizes)
        keep = chosen[owner]
        element, owner = values[keep], owner[keep]
        bound = ((np.log(REGISTERS) + slack) / np.maximum(sizes, 1))[owner]
        point, step = np.zeros(len(element)), 0
        while len(element):
            step += 1
            code = mix(element + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
            point = point - np.log(((code >> np.uint64(24)).astype(np.float64) + 1) * 2.0**-40) / REGISTERS
            near = np.flatnonzero(point < bound)
            element, owner, bound, point = element[near], owner[near], bound[near], point[near]
            register = (code[near] & np.uint64(0xFFFFFF)).astype(np.int64) % REGISTERS
            np.minimum.at(flat, owner * REGISTERS + register, point)
        todo, slack = todo[np.isinf(first[todo]).any(1)], slack + 6
    first[sizes == 0] = 1
    return np.clip(np.floor(1 - np.log(first) / np.log(SCALE)) + _OFFSET, 0, 65535).astype("<u2")


def estimate_likeness(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard likeness that makes the registers of two sketches most probable, given the set sizes."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    likeness = np.linspace(0, 1, 101)[None, :] * np.minimum(share / (1 - share), (1 - share) / share)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-12, 1)

    more, less = chance(share - (1 - share) * likeness), chance(1 - share - share * likeness)
    fit = above * np.log(more) + below * np.log(less) + (a.shape[1] - above - below) * np.log(np.maximum(1 - more - less, 1e-12))
    return likeness[np.arange(len(a)), fit.argmax(1)]


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(len(column), REGISTERS)


def _described(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch):
                values, offsets = shingle_sets(texts, width)
                levels = sketches(values, offsets)
                n = np.diff(offsets)
                sums = np.concatenate([[0], np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)]).astype(np.uint64)
                digest = mix(sums[offsets[1:]] - sums[offsets[:-1]] + n.astype(np.uint64)).astype(np.int64)
                yield pa.record_batch([
                    batch.column(0).slice(start, len(texts)), batch.column(2).slice(start, len(texts)), pa.array(n.astype(np.int64)),
                    pa.array(digest, mask=n == 0), pa.array([row.tobytes() for row in levels], pa.binary())],
                    ["doc_id", "text_key", "n_shingles", "node", "sketch"])
    return run


def _likely(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                likeness = estimate_likeness(*map(_registers, batch.columns[2:4]), *map(np.asarray, batch.columns[4:6]))
                yield batch.filter(pa.array(likeness >= threshold - SLACK)).select(["a", "b"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch):
                values, offsets = shingle_sets(texts, width)
                parts = [values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.record_batch([batch.column(0).slice(start, len(texts)), pa.array(parts, pa.binary())], ["node", "shingles"])
    return run


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_alike(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64), percent)
                    for a, b in zip(batch.column(2), batch.column(3))]
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])
    return run


def _by_group(work: Callable[[pa.Table], pa.Table]):
    """Apply ``work`` to the rows of each value of ``group``, by which they are sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.asarray(batch.column("group"))
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for start, end in zip(edges[:-1], edges[1:]):
                if held and start < end and held[0].column("group")[0].as_py() != keys[start]:
                    yield from work(pa.Table.from_batches(held).combine_chunks()).to_batches()
                    held = []
                if start < end:
                    held.append(batch.slice(start, end - start))
        if held:
            yield from work(pa.Table.from_batches(held).combine_chunks()).to_batches()
    return run


def _open_pairs(table: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each seeking row of a group: the other rows that may be its near-duplicates, likeliest first.

    Left out are pairs of one component, pairs that the set sizes or the sketches rule out, and pairs that meet in an earlier band too.
    """
    nodes, components, sizes, seeks, apart = (np.asarray(table.column(c)) for c in ("node", "component", "n_shingles", "seeks", "apart"))
    levels, band = _registers(table.column("sketch")), table.column("band")[0].as_py()
    home = np.flatnonzero(~seeks)
    for i in np.flatnonzero(seeks):
        # Two members that both seek meet twice; the larger one asks.
        other = home[(components[home] != components[i]) & (~apart[home] | (nodes[home] < nodes[i]))
                     & (100 * np.minimum(sizes[home], sizes[i]) >= percent * np.maximum(sizes[home], sizes[i]))]
        same = levels[other] == levels[i]
        share = same.mean(1)
        near = np.flatnonzero(share >= percent / 100 - SLACK)
        near = near[same[near].reshape(-1, BANDS, ROWS).all(2).argmax(1) == band]
        if len(near):
            yield i, other[near[np.argsort(-share[near], kind="stable")]]


def _with_open_pairs(percent: int):
    """The rows that are in any open pair of their group."""
    def work(table: pa.Table) -> pa.Table:
        wanted = np.zeros(len(table), bool)
        for i, others in _open_pairs(table, percent):
            wanted[i] = wanted[others] = True
        return table.filter(pa.array(wanted))
    return _by_group(work)


def _links_between(percent: int):
    """Links that join the components of a group; pairs that earlier links have joined are skipped."""
    def work(table: pa.Table) -> pa.Table:
        nodes, joined = np.asarray(table.column("node")), np.asarray(table.column("component")).copy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
        found = []
        for i, others in _open_pairs(table, percent):
            for k in others:
                if joined[i] != joined[k] and _alike(sets[i], sets[k], percent):
                    found.append((nodes[i], nodes[k]))
                    joined[joined == joined[k]] = joined[i]
        return pa.table({name: pa.array([pair[side] for pair in found], pa.int64()) for side, name in enumerate("ab")})
    return _by_group(work)


def link_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles, lower-cased, share at least ``percent`` of their union.

    One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that can be reached over links, itself
    included), ``text_key`` (a hash of the text) and ``kept``, true for the document with that id. Texts with fewer words have their whole word sequence as one shingle;
    null texts and texts without words have none and stay alone. In a group where no document has an id all are kept.
    """
    threshold = percent / 100
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    described = store_for_run(texts.mapInArrow(
        _described(width), "doc_id long, text_key long, n_shingles long, node long, sketch binary"), "near-duplicate-sketches")
    # Documents with equal sets are one node from here on.
    nodes = store_for_run(described.where("node IS NOT NULL").groupBy("node").agg(
        F.min_by(F.struct("n_shingles", "sketch", "text_key", "doc_id"), F.struct("text_key", "doc_id")).alias("x")).select("node", "x.*"), "near-duplicate-nodes")
    numbered = nodes.select("node", "sketch", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    banded = numbered.select("node", "band", F.xxhash64("band", F.substring("sketch", F.col("band") * 2 * ROWS + 1, F.lit(2 * ROWS))).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = store_for_run(banded.join(shared, "bucket"), "near-duplicate-buckets")
    shares = members.groupBy("node").agg(F.sum("members").alias("shares"))
    centre = members.join(shares, "node").groupBy("bucket").agg(F.max(F.struct("shares", "node")).alias("most")).select(
        "bucket", F.col("most.node").alias("b"))
    pairs = members.join(centre, "bucket").where("node <> b").select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()

    def full_sets(wanted: DataFrame) -> DataFrame:
        # One document of each node is enough, however many copies it has.
        wanted = wanted.distinct().join(nodes.select("node", "text_key", F.col("doc_id").alias("of_doc")), "node")
        texts = docs.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("of_text"))
        found = texts.join(wanted, (F.col("of_text") == F.col("text_key")) & F.col("doc_id").eqNullSafe(F.col("of_doc")))
        return store_for_run(found.select("node", "text").mapInArrow(_sets(width), "node long, shingles binary").dropDuplicates(["node"]), "near-duplicate-sets")

    def confirm(pairs: DataFrame) -> DataFrame:
        sides = [nodes.select(F.col("node").alias(s), F.col("sketch").alias(f"sketch_{s}"), F.col("n_shingles").alias(f"n_{s}")) for s in "ab"]
        likely = store_for_run(pairs.join(sides[0], "a").join(sides[1], "b").select(
            "a", "b", "sketch_a", "sketch_b", "n_a", "n_b").mapInArrow(_likely(threshold), "a long, b long"), "near-duplicate-pairs")
        full = full_sets(likely.select(F.col("a").alias("node")).union(likely.select("b")))
        sets = [full.select(F.col("node").alias(s), F.col("shingles").alias(f"set_{s}")) for s in "ab"]
        return likely.join(sets[0], "a").join(sets[1], "b").select("a", "b", "set_a", "set_b").mapInArrow(_confirmed(percent), "a long, b long")

    links = store_for_run(confirm(pairs), "near-duplicate-links")
    groups = connected_components(links)
    # Members outside a bucket's largest component seek partners among all members.
    grouped = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = grouped.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("components")).where("components > 1")
    marked = grouped.join(largest, "bucket").withColumn("apart", F.col("component") != F.col("most.component"))
    # Members and seekers of a crowded bucket are dealt into parts, and each part of one meets each part of the other,
    # so that no task holds the whole bucket and no pair is left out.
    parts, seeking = F.ceil(F.col("members") / CROWD), F.ceil((F.col("members") - F.col("most.n")) / CROWD)
    own, asks = F.pmod(F.xxhash64("node", "bucket"), parts), F.pmod(F.xxhash64("bucket", "node"), seeking)
    sides = [marked.withColumn("seeks", F.lit(False)).withColumn("meets", F.explode(F.sequence(F.lit(0).cast("long"), seeking - 1))).withColumn(
                 "group", F.xxhash64("bucket", own, "meets")),
             marked.where("apart").withColumn("seeks", F.lit(True)).withColumn("meets", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).withColumn(
                 "group", F.xxhash64("bucket", "meets", asks))]
    rows = sides[0].unionByName(sides[1])
    kinds = "group long, node long, component long, band int, seeks boolean, apart boolean, n_shingles long, sketch binary"
    rows = rows.join(nodes.select("node", "n_shingles", "sketch"), "node").select(*(kind.split()[0] for kind in kinds.split(", ")))
    open_rows = store_for_run(rows.repartition("group").sortWithinPartitions("group").mapInArrow(_with_open_pairs(percent), kinds), "near-duplicate-apart")
    more = (open_rows.join(full_sets(open_rows.select("node")), "node").repartition("group").sortWithinPartitions("group")
            .mapInArrow(_links_between(percent), "a long, b long"))
    groups = connected_components(links.unionByName(more))
    named = described.select("doc_id", "text_key", "n_shingles", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.where("node IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "text_key").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates of a kept document, with all their columns."""
    removed = link_near_duplicates(docs, width, percent).where("NOT kept").select(
        F.col("doc_id").alias("removed_id"), F.col("text_key").alias("removed_text")).distinct()
    same = docs["doc_id"].eqNullSafe(removed["removed_id"]) & F.xxhash64(docs["text"]).eqNullSafe(removed["removed_text"])
    return docs.join(removed, same, "left_anti")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents, by shingles of two words."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return link_near_duplicates(docs, width=2).select("doc_id", "n_shingles", "component_id", "kept")
