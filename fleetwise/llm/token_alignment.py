"""Aligning the tokens of two tokenizers over the same texts.

A byte-level BPE vocabulary (A) and a SentencePiece vocabulary (B) cut a text in different places. Each tokenizer gives an incidence
matrix of tokens and the bytes they cover; the product of one with the other's transpose links the tokens that overlap. Where
tokens of both end at the same byte a group ends, and the product of the two incidence matrices of tokens and groups links
all tokens that share a group. How often two ids are linked in the whole corpus tells which ids stand for each other.

Neither vocabulary joins anything across a single space between two visible characters, so texts are aligned word by word and
each different word only once in a while. Blocks of bounded size list their pairs of ids, and Spark counts these.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetwise.llm.blocks import pack_numbers, unpack_numbers
from fleetwise.llm.tokens import SAFE_SPACE, TextEncoder, byte_symbols, tokenizer_path
from fleetwise.session import store_for_run

PIECE_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 4 << 20
REMEMBERED = 200_000

_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says, one range after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


class Incidence:
    """A sparse matrix of zeros and ones in compressed rows; the columns of a row ascend."""

    def __init__(self, row_starts: np.ndarray, columns: np.ndarray):
        self.row_starts, self.columns = row_starts, columns

    @classmethod
    def of_parts(cls, ends: np.ndarray) -> Incidence:
        """Rows that cover the columns one after another, each up to its end."""
        return cls(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0))

    def transposed(self) -> Incidence:
        row = np.repeat(np.arange(len(self.row_starts) - 1), np.diff(self.row_starts))
        order = np.argsort(self.columns, kind="stable")
        n_columns = int(self.columns.max()) + 1 if len(self.columns) else 0
        return Incidence(np.searchsorted(self.columns[order], np.arange(n_columns + 1)), row[order])

    def product(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row and column of each entry of the product that is not zero, and the entry: how many columns of this matrix lead there.

        Each row of the product gathers the rows of ``other`` that this matrix's row names.
        """
        widths = np.diff(other.row_starts)[self.columns]
        row = np.repeat(np.repeat(np.arange(len(self.row_starts) - 1), np.diff(self.row_starts)), widths)
        column = other.columns[ranges(other.row_starts[:-1][self.columns], widths)]
        code = row * (int(other.columns.max()) + 1 if len(other.columns) else 1) + column
        if (code[1:] < code[:-1]).any():
            order = np.argsort(code, kind="stable")
            row, column, code = row[order], column[order], code[order]
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)])
        return row[first], column[first], np.diff(np.append(first, len(code)))


class Alignment:
    """Tokens of two tokenizers over the same bytes, given by the offsets where they end."""

    def __init__(self, a_ends: np.ndarray, b_ends: np.ndarray):
        self._a, self._b = Incidence.of_parts(a_ends), Incidence.of_parts(b_ends)
        self.group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        self.a_group, self.b_group = np.searchsorted(self.group_ends, a_ends), np.searchsorted(self.group_ends, b_ends)

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of A and B that overlap, and the number of bytes they share."""
        return self._a.product(self._b.transposed())

    def group_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of A and B that lie in the same group."""
        a, b = (Incidence(np.arange(len(group) + 1), group) for group in (self.a_group, self.b_group))
        return a.product(b.transposed())[:2]


class _Words(dict):
    """Numbers of words in the order in which they came; a word that no safe space sets apart is refused."""

    def __missing__(self, word: str) -> int:
        if not word or word[0].isspace():
            raise KeyError(word)
        return self.setdefault(word, len(self))


def _group_texts(alignment: Alignment, a: np.ndarray, b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids of all groups as text, ``a1,a2|b1;a3|b2;``, and where each group ends in it."""
    groups = np.arange(len(alignment.group_ends))
    a_place = np.arange(len(a)) + np.searchsorted(alignment.b_group, alignment.a_group)
    b_place = np.arange(len(b)) + np.searchsorted(alignment.a_group, alignment.b_group, "right")
    ids, marks = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[a_place], ids[b_place] = a, b
    last_b = b_place[np.searchsorted(alignment.b_group, groups, "right") - 1]
    marks[a_place[np.searchsorted(alignment.a_group, groups, "right") - 1]] = ord("|")
    marks[last_b] = ord(";")
    powers = 10 ** np.arange(len(str(int(ids.max(initial=0)))) - 1, -1, -1)
    characters = np.column_stack([ids[:, None] // powers % 10 + ord("0"), marks]).astype(np.uint8)
    written = np.column_stack([ids[:, None] >= powers, np.ones(len(ids), bool)])
    written[:, -2] = True
    return characters[written].tobytes(), np.cumsum(written.sum(1))[last_b]


class WordAligner:
    """Aligns words in batches and remembers them until there are more than ``remembered``."""

    def __init__(self, a_path: str, b_path: str, remembered: int = REMEMBERED):
        self._encoder, self._pieces = TextEncoder(a_path, remembered), SentencePieceProcessor(model_file=b_path)
        self._remembered = remembered
        names, symbols = self._encoder.vocabulary(), set(byte_symbols().values())
        self._a_sizes = np.zeros(max(names) + 1, np.int64)
        for token, name in names.items():
            self._a_sizes[token] = len(name) if symbols.issuperset(name) else 0
        self._b_bytes = [self._piece_bytes(i) for i in range(self._pieces.get_piece_size())]
        self._b_sizes = np.array([len(b) for b in self._b_bytes])
        self._forget()

    def _piece_bytes(self, piece: int) -> bytes:
        if self._pieces.is_control(piece) or self._pieces.is_unknown(piece):
            return b""
        name = self._pieces.id_to_piece(piece)
        byte = _BYTE_PIECE.fullmatch(name)
        return bytes([int(byte[1], 16)]) if byte else name.replace("▁", " ").encode()

    def _forget(self) -> None:
        self._numbers = _Words()
        self.groups: list[bytes] = []
        # For each word its tokens of A and of B, groups and links; and where its links begin. A word without tokens can't be aligned.
        self.counts, self.link_starts, self.links = np.zeros((0, 4), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _parts(self, text: str) -> list[int]:
        try:
            return list(map(self._numbers.__getitem__, text.split(" ")))
        except KeyError:
            return [self._numbers.setdefault(part, len(self._numbers)) for part in SAFE_SPACE.split(text)]

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words of the texts by number, and how many each text has; none for a text that can't be aligned."""
        if len(self.groups) > self._remembered:
            self._forget()
        parts = [self._parts(text) if text else [] for text in texts]
        self._align(list(islice(self._numbers, len(self.groups), None)))
        sizes = np.array([len(p) for p in parts], np.int64)
        numbers = np.fromiter(chain.from_iterable(parts), np.int64, sizes.sum())
        text = np.repeat(np.arange(len(texts)), sizes)
        lost = np.bincount(text, self.counts[numbers, 0] == 0, len(texts)) > 0
        return numbers[~lost[text]], np.where(lost, 0, sizes)

    def _align(self, words: list[str]) -> None:
        """Align new words, each with a space before it."""
        if not words:
            return
        a_ids, b_ids = [self._encoder.part(" " + word) for word in words], self._pieces.encode(words, num_threads=1)
        for i, (word, pieces) in enumerate(zip(words, b_ids)):
            if b"".join(map(self._b_bytes.__getitem__, pieces)) != b" " + word.encode():
                a_ids[i], b_ids[i] = b"", []
        n_a, n_b = np.array([len(x) // 4 for x in a_ids]), np.array([len(x) for x in b_ids])
        a, b = np.frombuffer(b"".join(a_ids), "<u4").astype(np.int64), np.fromiter(chain.from_iterable(b_ids), np.int64, n_b.sum())
        alignment = Alignment(np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b]))
        of_word = np.repeat(np.arange(len(words)), n_a)
        left, right, _ = alignment.overlaps()
        n_links = np.bincount(of_word[left], minlength=len(words))
        last = np.searchsorted(alignment.a_group, np.arange(len(alignment.group_ends)), "right") - 1
        n_groups = np.bincount(of_word[last], minlength=len(words))
        content, ends = _group_texts(alignment, a, b)
        stops = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_groups)])].tolist()
        self.groups += [content[start:stop - 1] if stop > start else b"" for start, stop in zip(stops[:-1], stops[1:])]
        self.counts = np.concatenate([self.counts, np.column_stack([n_a, n_b, n_groups, n_links])])
        self.link_starts = np.concatenate([self.link_starts, self.link_starts[-1] + np.cumsum(n_links)])
        self.links = np.concatenate([self.links, a[left] * len(self._b_bytes) + b[right]])


@lru_cache(maxsize=1)
def _shared_aligner(a_path: str, b_path: str) -> WordAligner:
    return WordAligner(a_path, b_path)


_ALIGNED = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, "
            "pairs array<long>, pair_counts array<long>")
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Exact sums of consecutive runs of whole numbers."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(sizes, dtype=np.int64)
    return total[ends] - total[ends - sizes]


def _aligned(aligner: WordAligner, number: int, ids: list, texts: list[str]) -> pa.RecordBatch:
    """A row for each document of a block. The first one also lists the block's pairs of ids and, packed, which of them each text links."""
    words, sizes = aligner.words(texts)
    own, local = np.unique(words, return_inverse=True)
    n_links = aligner.counts[own, 3]
    pairs, places = np.unique(aligner.links[ranges(aligner.link_starts[own], n_links)], return_inverse=True)
    starts = np.cumsum(n_links) - n_links
    links = places[ranges(starts[local], n_links[local])]
    counts = [_sums(column[words], sizes) for column in aligner.counts.T]
    in_order = np.sort(np.repeat(np.arange(len(texts)), counts[3]) * len(pairs) + links)
    ends = np.cumsum(sizes).tolist()
    named = [aligner.groups[i] for i in words.tolist()]
    groups = [b";".join(named[end - n:end]) for end, n in zip(ends, sizes.tolist())]
    rest = [None] * (len(ids) - 1)
    return pa.record_batch([
        pa.array(np.full(len(ids), number)), pa.array(np.arange(len(ids), dtype=np.int32)), pa.array(ids, pa.int64()), *map(pa.array, counts),
        pa.array(groups, pa.binary()).cast(pa.string()), pa.array([pack_numbers(np.diff(in_order, prepend=0)), *rest], pa.binary()),
        pa.array([pairs, *rest], pa.list_(pa.int64())), pa.array([np.bincount(links, minlength=len(pairs)), *rest], pa.list_(pa.int64()))], _names(_ALIGNED))


def _in_blocks(a_path: str, b_path: str, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _shared_aligner(a_path, b_path), TaskContext.get().partitionId() << 32
        ids: list = []
        texts: list[str] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= block_bytes:
                    yield _aligned(aligner, number, ids, texts)
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield _aligned(aligner, number, ids, texts)
    return run


def _rated(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up how often the pairs that each document of a block links are linked anywhere."""
    docs, counts = docs.sort_by("place"), counts.sort_by("pair")
    n_links = np.asarray(docs["n_links"])
    gaps, = unpack_numbers(int(n_links.sum()), docs["links"][0].as_py(), 1)
    links = np.cumsum(gaps).astype(np.int64) % max(len(counts), 1)
    sums = [pa.array(_sums(np.asarray(counts[name])[links], n_links)) for name in ("best", "count")]
    names = _names(_RESULT)
    return pa.table([*(docs[name] for name in names[:-2]), *sums], names)


def align_documents(docs: DataFrame, a_path: str | None = None, b_path: str | None = None, block_bytes: int = BLOCK_BYTES,
                    keep_groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Align the tokens of both vocabularies over a space and the text of each document.

    One row per row of ``docs``: ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, of groups and of links (``n_links``); ``groups``, the ids of
    both in each group, as ``a1,a2|b1;a3|b2``; ``count_sum``, how often each link's pair of ids is linked in all documents, added up; and
    ``n_best``, the links whose pair is the most frequent of its B id. A null or empty text has no tokens, nor has one that
    a vocabulary can't give back byte for byte; the counts are then 0. The paths default to files in the folder ``TOKENIZER_DIR`` names.

    Groups take more room than the texts. ``keep_groups`` says what to keep of them, a checksum for instance, before rows are stored.
    """
    b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    aligned = store_for_run(docs.select("doc_id", "text").mapInArrow(_in_blocks(tokenizer_path(a_path), b_path, block_bytes), _ALIGNED).withColumn(
        "groups", keep_groups(F.col("groups")).cast("string")), "aligned-documents")
    pairs = aligned.where("place = 0").select(F.col("block").alias("of_block"), F.explode(F.arrays_zip("pairs", "pair_counts")).alias("x")).select(
        "of_block", F.col("x.pairs").alias("pair"), F.col("x.pair_counts").alias("n"))
    n_pieces = SentencePieceProcessor(model_file=b_path).get_piece_size()
    # An id of B meets no more ids than A has, so these windows stay small.
    own = Window.partitionBy(F.col("pair") % n_pieces)
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("count")).withColumn(
        "best", (F.col("count") == F.max("count").over(own)).cast("long"))
    answers = pairs.select("of_block", "pair").join(store_for_run(counts, "pair-counts"), "pair")
    return aligned.drop("pairs", "pair_counts").groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(_rated, _RESULT)


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of both vocabularies align in all documents, with a checksum of the groups."""
    aligned = align_documents(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")),
                              keep_groups=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
