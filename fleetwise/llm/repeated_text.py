"""Removing long passages that occur more than once, anywhere in a corpus.

Every byte covered by a string of a given length that also starts somewhere else goes, each occurrence alike.

To spread the work, each such string is assigned to an anchor: the short byte run inside it with the smallest hash. Equal
strings have equal anchors at equal places, so they also share the bytes around it: the strings of an anchor are split by where it lies in
them, and what all strings of one part have in common is their key. Only text around keys that occur twice needs a closer look. That
text is dealt by key and indexed in pieces of bounded size: suffixes in order give a Burrows-Wheeler transform, which has few
runs where text repeats. Match lengths are computed at the ends of runs only; all others follow from them while streaming over
the text. Where too many different surroundings share a key for one index, they are split into narrower parts with longer keys first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm.blocks import ByteHasher, mix, text_blocks, text_bytes
from fleetwise.llm.hot_keys import rows_with
from fleetwise.session import store_for_run

LENGTH, ANCHOR = 400, 32
INDEX_BYTES = 4 << 20
# Strings of one part begin within so many bytes of each other. In the last parts all strings are equal.
PART_STARTS = (185, 23, 1)
CROWD = 3_000
_PLACE_BITS = 24
_STRETCH = 1 << 23


def _smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, from running minima of whole stretches in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_windows(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int, part: int) -> tuple[np.ndarray, ...]:
    """Group the starts of all ``length``-byte strings by text, anchor and part, of at most ``part`` starts each.

    Gives the text's number, the first start in it, the number of starts, the hash of the bytes that all possible strings of the part share and
    the hash of all bytes the strings cover.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hasher, places = ByteHasher(data), np.arange(len(data) - anchor + 1)
    codes = hasher(places, places + anchor)
    ranked = codes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | places.astype(np.uint64)
    chosen = (_smallest_in_windows(ranked, length - anchor + 1) & np.uint64(2**_PLACE_BITS - 1)).astype(np.int64)
    starts = np.arange(len(chosen))
    text = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + length <= offsets[text + 1]
    starts, text, chosen = starts[inside], text[inside], chosen[inside]
    number = (chosen - starts) // part
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | (number[1:] != number[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin, number, chosen = starts[first], number[first], chosen[first]
    # The anchor lies ``nearest`` to ``farthest`` bytes behind the start of any string of the part.
    nearest, farthest = number * part, np.minimum((number + 1) * part - 1, length - anchor)
    shared = mix(hasher(chosen - nearest, chosen - farthest + length) + number.astype(np.uint64))
    return text[first], begin - offsets[text[first]], count, shared, hasher(begin, begin + count + length - 1)


def _windows(length: int, anchor: int, part: int):
    """Windows of stretches of text, whose first two columns are the text's key and the place where the stretch begins."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            for start, texts in text_blocks(batch):
                data, offsets = text_bytes(texts)
                # A very long text is taken in stretches that overlap by one byte less than a string.
                for at in range(0, max(len(data), 1), _STRETCH):
                    stretch = data[at:at + _STRETCH + length - 1]
                    local = np.clip(offsets - at, 0, len(stretch))
                    text, first, count, code, whole = anchored_windows(stretch, local, length, anchor, part)
                    first = first + np.maximum(at - offsets[text], 0) + places[start + text]
                    yield pa.record_batch([pa.array(keys[start + text]), pa.array(first), pa.array(count), pa.array(code.astype(np.int64)),
                                           pa.array(whole.astype(np.int64))], ["row_key", "first", "starts", "key", "whole"])
    return run


def suffix_order(data: np.ndarray) -> np.ndarray:
    """All suffixes of a byte array in order, by doubling the length compared in each round."""
    n, width = len(data), 7
    padded = np.concatenate([data.astype(np.int64) + 1, np.zeros(width, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(width):
        key = key * 257 + padded[k:k + n]
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]) + 1
        if rank[order[-1]] == n:
            return order
        further = np.zeros(n, np.int64)
        further[:max(n - width, 0)] = rank[width:]
        key, width = rank * (n + 1) + further, width * 2


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place of an array also start at another place."""
    n = len(data)
    repeated = np.zeros(n, bool)
    if n < 2:
        return repeated
    order = suffix_order(data)
    before = np.where(order > 0, data[order - 1].astype(np.int16), -1)
    # Where a run of the transform begins, the match with the suffix above is measured by bisection over hashes.
    ends = np.flatnonzero(before[1:] != before[:-1]) + 1
    a, b, hasher = order[ends - 1], order[ends], ByteHasher(data)
    low, high = np.zeros(len(ends), np.int64), n - np.maximum(a, b)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hasher(a, a + middle) == hasher(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    # From one place to the next a match gets shorter by one byte at most, and inside a run by exactly one.
    reach = np.arange(n)
    reach[b] += low
    matched = np.maximum.accumulate(reach) - np.arange(n)
    long = np.flatnonzero(matched[order] >= length)
    long = long[long > 0]
    repeated[order[long]] = True
    repeated[order[long - 1]] = True
    return repeated


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last place of each run of true values."""
    steps = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1) - 1


def _found(keys: list, first: list, last: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(keys, pa.int64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())], ["row_key", "first", "last"])


def _indexed(pieces: list[tuple[int, int, bytes]], length: int) -> pa.RecordBatch:
    """The places in their texts where repeated strings start, for pieces of text given by text, place and bytes."""
    merged: list[list] = []
    for key, at, content in sorted(pieces):
        # Pieces of one text that overlap become one, so that no place is there twice.
        if merged and merged[-1][0] == key and at <= merged[-1][1] + len(merged[-1][2]):
            merged[-1][2] += content[max(0, merged[-1][1] + len(merged[-1][2]) - at):]
        else:
            merged.append([key, at, bytearray(content)])
    # The byte between pieces occurs in no UTF-8 text.
    repeated = repeated_starts(np.frombuffer(b"\xff".join(m[2] for m in merged), np.uint8), length)
    keys, first, last, start = [], [], [], 0
    for key, at, content in merged:
        a, b = _runs(repeated[start:start + max(0, len(content) - length + 1)])
        keys += [key] * len(a)
        first += (a + at).tolist()
        last += (b + at).tolist()
        start += len(content) + 1
    return _found(keys, first, last)


def _index(length: int, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size, anchor = [], 0, None
        for batch in batches:
            for code, key, at, content in zip(*(column.to_pylist() for column in batch.columns)):
                if size > limit and code != anchor:
                    yield _indexed(pieces, length)
                    pieces, size = [], 0
                pieces.append((key, at, content))
                size, anchor = size + len(content), code
        if pieces:
            yield _indexed(pieces, length)
    return run


def _kept(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                content, out, at, n_spans = (text.as_py() or "").encode(), [], 0, 0
                for first, last in sorted((s["first"], s["last"]) for s in spans.as_py() or ()):
                    if first > at or not n_spans:
                        out.append(content[at:first])
                        n_spans += 1
                    at = max(at, last + length)
                out.append(content[at:])
                kept = b"".join(out)
                rows.append((doc_id, len(content), len(content) - len(kept), n_spans, kept))
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()])], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def _part(stretches: DataFrame, length: int, anchor: int, part: int, index_bytes: int, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Where repeated strings start in stretches of texts (``row_key``, ``at`` and ``text``), and stretches that need narrower parts."""
    windows = store_for_run(stretches.mapInArrow(
        _windows(length, anchor, part), "row_key long, first long, starts long, key long, whole long"), "text-windows")
    shared = windows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    windows = store_for_run(rows_with(windows, shared, ["key"], "n", windows.count()).drop("n"), "shared-windows")
    # Windows that are equal as a whole are repeated from their first string to their last.
    different = store_for_run(windows.groupBy("key", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "first", "starts")).alias("at")), "different-windows")
    copies = rows_with(windows, different.where("n > 1").select("key", "whole", "n"), ["key", "whole"], "n", windows.count()).select(
        "row_key", "first", (F.col("first") + F.col("starts") - 1).alias("last"))
    # One of each is compared with the others of the same key.
    several = different.groupBy("key").agg(F.count("*").alias("around")).where("around > 1")
    places = rows_with(different.select("key", "at"), several, ["key"], "around", different.count()).select("key", "around", "at.*")
    pieces = store_for_run(places.join(stretches.select("row_key", "at", "text"), "row_key").where(
        (F.col("first") >= F.col("at")) & (F.col("first") + F.col("starts") + length - 1 <= F.col("at") + F.octet_length("text"))).select(
        "around", "key", "row_key", "first", F.substring(
            F.col("text").cast("binary"), (F.col("first") - F.col("at")).cast("int") + 1, (F.col("starts") + length - 1).cast("int")).alias("content")),
        "compared-text")
    indexed = (pieces.where(F.col("around") <= crowd).repartition("key").sortWithinPartitions("key").select("key", "row_key", "first", "content")
               .mapInArrow(_index(length, index_bytes), "row_key long, first long, last long"))
    return copies.unionByName(indexed), pieces.where(F.col("around") > crowd).select("row_key", F.col("first").alias("at"), F.col("content").alias("text"))


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, index_bytes: int = INDEX_BYTES, crowd: int = CROWD,
                         part_starts: tuple[int, ...] = PART_STARTS) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere in the corpus or the same text.

    One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes, which may
    begin or end inside a character. Strings never cross documents; repeated rows are copies of each other and lose all long text.
    A null text is empty; an empty table gives no rows. Where more than ``crowd`` different surroundings share a key, they are split
    into the next narrower parts of ``part_starts``, which ends with 1, before they are indexed.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    stretches = keyed.where(F.octet_length("text") >= length).select("row_key", F.lit(0).cast("long").alias("at"), "text")
    spans = None
    for part in part_starts:
        found, stretches = _part(stretches, length, anchor, part, index_bytes, crowd)
        spans = found if spans is None else spans.unionByName(found)
        if stretches.isEmpty():
            break
    spans = spans.distinct().groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return keyed.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _kept(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def text_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of all documents without passages of 400 bytes that occur twice, as checksums."""
    rest = remove_repeated_text(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
