"""Token ids of documents in compact binary files, in ascending document order.

A file holds whole documents and can be read alone. Its layout, little-endian throughout:

========================  =====================================================
``magic``                 8 bytes, ``TOKBLK01``
``documents, values``     two unsigned 64-bit counts
document ids              signed 64-bit, one per document (the smallest value: null)
document lengths          unsigned 64-bit, ids per document, the end id included
block starts              unsigned 64-bit, the first 32-bit word of each block, and the end
block minima              unsigned 32-bit
block widths              unsigned 8-bit
exception starts          unsigned 64-bit, the first exception of each block, and the end
packed words              unsigned 32-bit
exception places          unsigned 8-bit, the place within the block
exception rests           unsigned 32-bit, the bits beyond the block's width
line feed                 1 byte, written by Spark's text writer
========================  =====================================================

A block holds 256 ids less their minimum, packed at the width that nine tenths of them fit.
The others keep their low bits in place and their remaining bits in the exception list. Value
``i`` of a block lies in lane ``i % 8``; each lane packs its 32 values into ``width`` words.
With the block starts a reader decodes any range of ids without touching the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwise.llm.tokens import shared_encoder, tokenizer_path
from fleetwise.session import delete_at_exit, new_table_path

MAGIC = b"TOKBLK01"
BLOCK, LANES = 256, 8
ROWS = BLOCK // LANES
FILE_VALUES = 4_000_000
_NULL_ID = -(2**63)
_STEP = 4096


def _shifts(width: int) -> Iterator[tuple[int, int, int]]:
    """For each of a lane's values: its row, its first word and its first bit there."""
    for row in range(ROWS):
        yield row, row * width // 32, row * width % 32


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """The words of blocks whose values have ``width`` bits; ``values`` is (blocks, rows, lanes)."""
    words = np.zeros((len(values), width, LANES), np.uint32)
    for row, word, bit in _shifts(width) if width else ():
        words[:, word] |= values[:, row] << np.uint32(bit)
        if bit + width > 32:
            words[:, word + 1] |= values[:, row] >> np.uint32(32 - bit)
    return words.reshape(len(values), -1)


def _unpacked(words: np.ndarray, width: int) -> np.ndarray:
    words = words.reshape(len(words), width, LANES)
    values = np.zeros((len(words), ROWS, LANES), np.uint32)
    mask = np.uint32(2**width - 1)
    for row, word, bit in _shifts(width) if width else ():
        part = words[:, word] >> np.uint32(bit)
        if bit + width > 32:
            part = part | words[:, word + 1] << np.uint32(32 - bit)
        values[:, row] = part & mask
    return values.reshape(len(words), BLOCK)


def encode_file(doc_ids: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> bytes:
    """The bytes of a file, without the line feed, for documents whose ids follow each other in ``values``."""
    n_blocks = -(-len(values) // BLOCK)
    blocks = np.zeros(n_blocks * BLOCK, np.uint32)
    blocks[:len(values)] = values
    blocks[len(values):] = values[-1] if len(values) else 0
    blocks = blocks.reshape(n_blocks, BLOCK)
    minima = blocks.min(1) if n_blocks else np.zeros(0, np.uint32)
    blocks -= minima[:, None]
    most = np.partition(blocks, BLOCK * 9 // 10, axis=1)[:, BLOCK * 9 // 10] if n_blocks else minima
    widths = np.ceil(np.log2(most.astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * LANES)])
    words = np.zeros(starts[-1], np.uint32)
    block, place = np.nonzero(blocks >> np.minimum(widths, 31)[:, None] >> (widths > 31)[:, None])
    rests = blocks[block, place] >> widths[block]
    exceptions = np.searchsorted(block, np.arange(n_blocks + 1))
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        for i in range(0, len(own), _STEP):
            rows = own[i:i + _STEP]
            low = blocks[rows] & np.uint32(2**int(width) - 1)
            to = starts[rows][:, None] + np.arange(int(width) * LANES)
            words[to] = _packed(low.reshape(-1, ROWS, LANES), int(width))
    parts = [np.array([len(doc_ids), len(values)], "<u8"), doc_ids.astype("<i8"), lengths.astype("<u8"),
             starts.astype("<u8"), minima.astype("<u4"), widths, exceptions.astype("<u8"), words.astype("<u4"),
             place.astype(np.uint8), rests.astype("<u4")]
    return MAGIC + b"".join(part.tobytes() for part in parts)


class TokenFile:
    """Random access to the ids in the bytes of one file."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        self._at, self._content = 8, content
        n_docs, self.n_values = map(int, self._take("<u8", 2))
        self.doc_ids, self.lengths = self._take("<i8", n_docs), self._take("<u8", n_docs).astype(np.int64)
        n_blocks = -(-self.n_values // BLOCK)
        self._starts = self._take("<u8", n_blocks + 1).astype(np.int64)
        self._minima, self._widths = self._take("<u4", n_blocks), self._take("u1", n_blocks)
        self._exceptions = self._take("<u8", n_blocks + 1).astype(np.int64)
        self._words = self._take("<u4", self._starts[-1])
        self._places, self._rests = self._take("u1", self._exceptions[-1]), self._take("<u4", self._exceptions[-1])

    def _take(self, kind: str, n: int) -> np.ndarray:
        part = np.frombuffer(self._content, kind, int(n), self._at)
        self._at += part.nbytes
        return part

    def values(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; only the blocks that hold them are decoded."""
        first, last = start // BLOCK, -(-stop // BLOCK)
        out = np.zeros((max(last - first, 0), BLOCK), np.uint32)
        widths = self._widths[first:last]
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            words = self._starts[own + first][:, None] + np.arange(int(width) * LANES)
            out[own] = _unpacked(self._words[words], int(width))
        lo, hi = self._exceptions[first], self._exceptions[max(last, first)]
        block = np.repeat(np.arange(len(out)), np.diff(self._exceptions[first:last + 1])) if len(out) else []
        out[block, self._places[lo:hi]] |= self._rests[lo:hi] << widths[block] if len(out) else 0
        out += self._minima[first:last, None]
        return out.reshape(-1)[start - first * BLOCK:stop - first * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0,
                      file_values: int = FILE_VALUES) -> None:
    """Encode the column ``text`` of every document and write the ids to new files below ``path``.

    Documents are in ascending ``doc_id`` order across the files in order of their names, rows with
    equal ids in order of their texts. A null text has the end id alone; a null id comes first. A file
    holds about ``file_values`` ids and a document is never cut. Other columns are ignored. Spark's
    committed text writer stores the files, so any file system works and a lost executor leaves no half file.
    """
    vocabulary = tokenizer_path(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(vocabulary)
        ids, lengths, parts, n = [], [], [], 0

        def one_file() -> pa.RecordBatch:
            content = encode_file(np.array(ids, np.int64), np.array(lengths), np.frombuffer(b"".join(parts), "<u4"))
            return pa.record_batch([pa.array([content], pa.binary())], ["value"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = encode(text.as_py() or "") + end
                ids.append(_NULL_ID if doc_id is None else doc_id)
                lengths.append(len(values) // 4)
                parts.append(values)
                n += lengths[-1]
                if n >= file_values:
                    yield one_file()
                    ids, lengths, parts, n = [], [], [], 0
        if ids:
            yield one_file()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    content = ordered.mapInArrow(files, "value binary").select(F.col("value").cast("string"))
    content.write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files below ``path``.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, the CRC-32
    of its ids as little-endian unsigned 32-bit integers. Every id is decoded.
    """
    files = spark.read.format("binaryFile").load(path)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [np.frombuffer(x.as_py(), "<u8", 1, 16)[0] for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(heads, pa.int64())], ["file", "n"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                file = TokenFile(content.as_py())
                ends = np.cumsum(file.lengths)
                starts, sums, first = ends - file.lengths, [], 0
                while first < len(ends):
                    last = max(first + 1, int(np.searchsorted(ends, starts[first] + (1 << 20), "right")))
                    values = file.values(starts[first], ends[last - 1]).astype("<u4")
                    sums += [zlib.crc32(values[a:b]) for a, b in zip(starts[first:last] - starts[first], ends[first:last] - starts[first])]
                    first = last
                yield pa.record_batch([
                    pa.array([name.as_py()] * len(ends), pa.string()),
                    pa.array(file.doc_ids, mask=file.doc_ids == _NULL_ID), pa.array(starts, pa.int64()),
                    pa.array(file.lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["file", "doc_id", "place", "n_tokens", "ids_crc32"])

    name = F.element_at(F.split("path", "/"), -1).alias("file")
    # Spark numbers the files by task and by their order in it.
    order = [F.regexp_extract("file", part, 1).cast("int") for part in (r"^part-(\d+)", r"-c(\d+)[^-]*$")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (files.select(name, F.substring("content", 1, 24).alias("head"))
               .mapInArrow(totals, "file string, n long")
               .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    rows = files.select(name, "content").mapInArrow(
        documents, "file string, doc_id long, place long, n_tokens long, ids_crc32 long")
    return rows.join(offsets, "file").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into token files in the shared folder and describe each from the files read back."""
    path = new_table_path(spark, "token-files")
    delete_at_exit(spark, path)
    write_token_files(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")), path)
    return read_token_files(spark, path)
