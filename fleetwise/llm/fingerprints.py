"""Small fingerprints of whole texts whose agreement estimates how much two texts share.

One-permutation MinHash over shingles of five words: each shingle is hashed once, the hash names a
bin, and a bin keeps its smallest hash. An empty bin borrows from a bin that a hash sequence of its
own picks (optimal densification), so short texts compare as fairly as long ones. Only the lowest two bits of each
bin are stored; the chance agreement of such short values is taken off the estimate.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwise.llm.blocks import BLOCK_BYTES, hashed_words, mix, shingles
from fleetwise.session import store_for_run

BINS, BITS, WIDTH = 256, 2, 5
_EMPTY = np.uint64(2**64 - 1)


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of packed bits per text. Texts without words have all bits zero."""
    values, offsets = shingles(*hashed_words(pa.array(texts, pa.large_string())), WIDTH)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    bins = np.full(len(texts) * BINS, _EMPTY)
    np.minimum.at(bins, owner * BINS + (values >> np.uint64(56)).astype(np.int64), values & np.uint64(2**56 - 1))
    bins = bins.reshape(-1, BINS)
    filled = bins != _EMPTY
    some = filled.any(1)
    row, place = np.nonzero(~filled & some[:, None])
    donors, attempt = bins.copy(), 0
    while len(row):
        attempt += 1
        donor = (mix(place.astype(np.uint64) * np.uint64(0x9E3779B9) + np.uint64(attempt << 40)) % np.uint64(BINS)).astype(np.int64)
        found = filled[row, donor]
        donors[row[found], place[found]] = bins[row[found], donor[found]]
        row, place = row[~found], place[~found]
    # The bin's number takes part, so that a value lent to several bins has bits of its own in each.
    own = mix(np.arange(1, BINS + 1, dtype=np.uint64))
    low = (mix(donors ^ own) & np.uint64(2**BITS - 1)).astype(np.uint8)
    low[~some] = 0
    bits = low[:, :, None] >> np.arange(BITS, dtype=np.uint8) & 1
    return np.packbits(bits.reshape(len(texts), -1), axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles, 0 to 1, of the texts behind two arrays of fingerprints."""
    differ = np.unpackbits(a ^ b, axis=1).reshape(len(a), BINS, BITS).any(2)
    chance = 0.5 ** BITS
    return np.clip((1 - differ.mean(1) - chance) / (1 - chance), 0, 1)


def _edited(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compared(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Fingerprints of texts, of their edited versions and of the following texts, compared."""
    edited = [_edited(a, b) for a, b in zip(texts, following)]
    # Most of the following texts are the next of the texts themselves.
    own = fingerprints([*texts, following[-1]]) if following[:-1] == texts[1:] else None
    first, then = (own[:-1], own[1:]) if own is not None else (fingerprints(texts), fingerprints(following))
    changed = fingerprints(edited)
    return pa.record_batch([
        pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).digest() for t in edited], pa.binary()),
        pa.array([x.tobytes() for x in first], pa.binary()), pa.array([x.tobytes() for x in changed], pa.binary()),
        pa.array(likeness(first, changed)), pa.array(likeness(first, then)),
        pa.array([None] * len(ids), pa.string()), pa.array([None] * len(ids), pa.int32())], _NAMES)


_RESULT = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
           "near_edited double, near_next double, open_text string, part int")
_NAMES = [column.split()[0] for column in _RESULT.split(", ")]


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text of a partition with the one after it; give out the first and last text for the seams."""
    ids: list = []
    texts: list[str] = []
    size, first, number = 0, None, 0
    for batch in batches:
        for doc_id, text, part in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            text, number = text.as_py() or "", part.as_py()
            first = first or (doc_id, text)
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size > BLOCK_BYTES // 2 and len(texts) > 1:
                yield _compared(ids[:-1], texts[:-1], texts[1:])
                ids, texts, size = ids[-1:], texts[-1:], len(text)
    if len(texts) > 1:
        yield _compared(ids[:-1], texts[:-1], texts[1:])
    if texts:
        seam = [(*first, 2 * number), (ids[-1], texts[-1], 2 * number + 1)]
        yield pa.RecordBatch.from_pylist(
            [dict.fromkeys(_NAMES) | {"doc_id": i, "open_text": t, "part": n} for i, t, n in seam], schema=_SCHEMA)


_SCHEMA = pa.schema(list(zip(_NAMES, [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(),
                                      pa.float64(), pa.string(), pa.int32()])))


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield _compared(*(column.to_pylist() for column in batch.columns))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, to show how the likeness follows the shared text.

    In the edited version the second half of the text gives way to the start of the next document, in
    descending order of ``doc_id`` (equal ids by text, null ids last); the first one follows the last. Columns: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` (hexadecimal), ``near_edited`` and ``near_next``. A null text
    counts as empty. Each text is moved once, to its place in the order.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("text").asc_nulls_first()]
    ordered = docs.select("doc_id", "text").repartitionByRange(n, order[0]).sortWithinPartitions(*order)
    rows = store_for_run(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(_in_order, _RESULT), "fingerprints")
    # Two rows for each partition: its first text, and its last, which is followed by the first of the next partition.
    ends = rows.where("part IS NOT NULL").select("doc_id", "open_text", "part")
    around = Window.orderBy("part")
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead("open_text").over(around), F.first("open_text").over(whole))
    seams = ends.withColumn("following", following).where("part % 2 = 1").select("doc_id", "open_text", "following")
    return rows.where("part IS NULL").unionByName(seams.mapInArrow(_seams, _RESULT)).select(
        "doc_id", "n_chars", *(F.lower(F.hex(c)).alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")),
        "near_edited", "near_next")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_documents(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")))
