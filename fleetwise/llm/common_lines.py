"""Removing lines that many documents share, such as licence headers, navigation and boilerplate.

Lines are compared without white space around them and without regard to ASCII capitals. How many documents hold a line is
kept in runs: tables of line hashes with counts, bucketed and sorted by hash. Each delivery of documents is merged with the
runs there are: lines already known to be common leave it, the others are added as a run of their own. When a level has
several runs, they become one run of the next level, so a line is rewritten only a few times however many deliveries follow.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm.blocks import ByteHasher, lower_bytes, text_blocks, text_bytes, word_bounds
from fleetwise.llm.buckets import bucketed_for_run
from fleetwise.llm.hot_keys import rows_with
from fleetwise.session import store_for_run

MIN_DOCUMENTS = 10
DELIVERIES = 4
LEVEL_RUNS = 3

_NEWLINE = 10


def line_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A hash for each line of the texts (0: nothing but white space), its text's number, and the bytes where it begins and ends."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == _NEWLINE)
    begins = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    owner = np.searchsorted(breaks, offsets[:-1])
    counts = np.diff(np.append(owner, len(breaks))) + 1
    text = np.repeat(np.arange(len(texts)), counts)
    # A line ends at its break, the last one with its text.
    ends = np.empty(len(begins), np.int64)
    last = np.cumsum(counts) - 1
    inner = np.ones(len(begins), bool)
    inner[last] = False
    ends[last], ends[inner] = offsets[1:], breaks
    starts, stops = word_bounds(data, offsets)
    first, final = np.searchsorted(starts, begins), np.searchsorted(stops, ends, "right") - 1
    keys, solid = np.zeros(len(begins), np.uint64), first <= final
    keys[solid] = ByteHasher(lower_bytes(data))(starts[first[solid]], stops[final[solid]]) | np.uint64(1)
    return keys.view(np.int64), text, begins, ends


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_blocks(batch):
            keys, text, _, _ = line_keys(texts)
            order = np.lexsort((keys, text))
            keys, text = keys[order], text[order]
            once = (keys != 0) & np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[:len(keys)]
            yield pa.record_batch([batch.column(0).take(pa.array(start + text[once])), pa.array(keys[once])], ["row_key", "line"])


class LineRuns:
    """In how many documents each line occurs, over any number of deliveries. Runs have equal buckets, so merging them moves no row."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS, level_runs: int = LEVEL_RUNS):
        self._min, self._level_runs = min_documents, level_runs
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        def both(a: DataFrame, b: DataFrame) -> DataFrame:
            b = b.withColumnRenamed("documents", "more")
            total = F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))
            return a.join(b.hint("merge"), "line", "full").select("line", total.alias("documents"))
        return reduce(both, runs)

    def add(self, lines: DataFrame) -> None:
        """Add a delivery: a row for each document and different ``line`` in it."""
        fresh = lines.groupBy("line").agg(F.count("*").alias("documents"))
        for run in (run for level in self.levels for run in level):
            fresh = fresh.join(run.where(F.col("documents") >= self._min).hint("merge"), "line", "left_anti")
        arriving, level = bucketed_for_run(fresh, "line-run", "line"), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(arriving)
            if len(self.levels[level]) < self._level_runs:
                return
            arriving, self.levels[level] = bucketed_for_run(self._merged(self.levels[level]), "line-run", "line"), []
            level += 1

    def common(self) -> DataFrame:
        """The lines that enough documents hold: ``line`` and ``documents``, a count that stops growing once it is enough."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("documents") >= self._min)


def _rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines listed for them."""
    for batch in batches:
        for start, texts in text_blocks(batch):
            keys, text, begins, ends = line_keys(texts)
            listed = batch.column(2).slice(start, len(texts))
            sizes = np.asarray(pc.list_value_length(listed))
            marks = np.asarray(listed.flatten())
            # Lines and marks meet by text and hash.
            codes = np.unique(np.concatenate([keys, marks]), return_inverse=True)[1]
            width = np.int64(len(codes) + 1)
            gone = np.isin(text * width + codes[:len(keys)], np.repeat(np.arange(len(texts)), sizes) * width + codes[len(keys):])
            n_lines, n_dropped = np.bincount(text, minlength=len(texts)), np.bincount(text, gone, len(texts)).astype(np.int64)
            data, offsets = text_bytes(texts)
            content, rest = data.tobytes(), []
            first = np.concatenate([[0], np.cumsum(n_lines)])
            for i in range(len(texts)):
                if not n_dropped[i]:
                    rest.append(content[offsets[i]:offsets[i + 1]])
                    continue
                kept = np.flatnonzero(~gone[first[i]:first[i + 1]]) + first[i]
                rest.append(b"\n".join([content[a:b] for a, b in zip(begins[kept].tolist(), ends[kept].tolist())]))
            yield pa.record_batch([batch.column(0).slice(start, len(texts)), pa.array(n_lines), pa.array(n_dropped),
                                   pa.array(rest, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])


def remove_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, deliveries: int = DELIVERIES) -> DataFrame:
    """Drop every line that occurs in at least ``min_documents`` documents from all of them; lines of white space stay.

    One row per row of ``docs``: ``doc_id``, ``n_lines`` before, ``n_dropped`` and ``text``, the other lines joined by line feeds. A null or
    empty text is one empty line; repeated rows count as documents of their own. The table is added in several deliveries.
    Texts are joined with their common lines by a hash of id and text, so copies of a text do not meet in one task.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    lines = store_for_run(keyed.select("row_key", "text").mapInArrow(_lines, "row_key long, line long"), "document-lines")
    runs = LineRuns(min_documents)
    for part in range(deliveries):
        runs.add(lines.where(F.pmod("row_key", F.lit(deliveries)) == part))
    common = store_for_run(runs.common(), "common-lines")
    shared = rows_with(lines, common, ["line"], "documents", lines.count())
    marks = shared.groupBy("row_key").agg(F.collect_set("line").alias("common"))
    return keyed.join(marks.hint("merge"), "row_key", "left").select("doc_id", "text", F.coalesce("common", F.array().cast("array<bigint>"))).mapInArrow(
        _rest, "doc_id long, n_lines long, n_dropped long, text string")


def text_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of all documents without the lines that ten or more of them share, as checksums."""
    rest = remove_common_lines(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
