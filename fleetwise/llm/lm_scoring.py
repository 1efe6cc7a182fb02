"""Scoring documents by cross-entropy difference between a target and a background language model.

Both are interpolated bigram models with the same smoothing over one shared vocabulary, the words of all documents. The target
model counts the documents known to be good, the background model all documents. A document's score is the mean over its words of the
target model's loss less the background model's; the lower it is, the more the document reads like the target. When a document is
scored its own counts are taken out of both models first, so that a text is never judged by having been seen.

The models are tables with a row for each word and pair of words, so they grow with the corpus. Documents are dealt into blocks of
bounded size and the hashes of words and pairs into ranges, more of them the larger the corpus. A block sends each range its own words and
pairs once, packed, and gets back the counts of the corpus in the same order; no task holds a whole model.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm.blocks import BLOCK_BYTES, hashed_words, mix, pack_numbers, text_blocks, unpack_numbers
from fleetwise.llm.buckets import bucketed_for_run
from fleetwise.session import store_for_run

SLICES = 8
RANGE_BYTES = 12 << 20
PAIR_SHARE = 0.5
SMOOTHING = 0.1


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its own key (odd) and that of the pair with the word before it (even), and where each text's words begin.

    A text's first word is paired with a mark for the beginning.
    """
    words, offsets = hashed_words(texts, lower=True)
    before = np.zeros(len(words), np.uint64)
    before[1:] = words[:-1]
    before[offsets[:-1][np.diff(offsets) > 0]] = 1
    pairs = mix(before * np.uint64(3) + words)
    return words | np.uint64(1), pairs & ~np.uint64(1), offsets


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the blocks, of at most about ``SLICES * BLOCK_BYTES`` of text or one longer text more, and the rows."""
    block, size, row = TaskContext.get().partitionId() << 32, 0, 0
    for batch in batches:
        for start, texts in text_blocks(batch):
            if size >= (SLICES - 1) * BLOCK_BYTES:
                block, size = block + 1, 0
            size += texts.nbytes
            part = batch.slice(start, len(texts))
            yield pa.record_batch([*part.columns, pa.array(np.full(len(part), block)), pa.array(np.arange(row, row + len(part)))],
                                  [*part.schema.names, "block", "row"])
            row += len(part)


def _tally(keys: np.ndarray, background: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    names, place = np.unique(keys, return_inverse=True)
    return names, np.bincount(place, background, len(names)), np.bincount(place, target, len(names))


def _counted(ranges: int):
    """Each block's words and pairs with their counts in all its documents and in those of the target, packed by key range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        current = begin = following = None

        def packed() -> Iterator[pa.RecordBatch]:
            if held:
                tally = _tally(*map(np.concatenate, zip(*held)))
                numbers = _range_of(tally[0], ranges)
                edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
                for a, b in zip(edges[:-1], edges[1:]):
                    if a < b:
                        keys, *counts = (c[a:b] for c in tally)
                        yield pa.record_batch([
                            *[pa.array([int(x)], pa.int64()) for x in (current, begin, numbers[a], b - a)],
                            pa.array([pack_numbers(np.diff(keys, prepend=np.uint64(0)), *counts)])], ["block", "begin", "range", "n", "packed"])

        for batch in batches:
            blocks, numbers = np.asarray(batch.column(3)), np.asarray(batch.column(4))
            edges = [0, *(np.flatnonzero((np.diff(blocks) != 0) | (np.diff(numbers) != 1)) + 1), len(blocks)] if len(blocks) else [0]
            for first, last in zip(edges[:-1], edges[1:]):
                if blocks[first] != current or numbers[first] != following:
                    yield from packed()
                    held, current, begin = [], blocks[first], numbers[first]
                following = numbers[last - 1] + 1
                rows = batch.slice(first, last - first)
                good = np.asarray(rows.column(2))
                for start, texts in text_blocks(rows):
                    single, pair, offsets = _features(texts)
                    in_target = np.repeat(good[start:start + len(texts)], np.diff(offsets))
                    held.append(_tally(np.concatenate([single, pair]), np.ones(2 * len(single)), np.tile(in_target, 2)))
        yield from packed()
    return run


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def _summed(requests: pa.Table) -> pa.Table:
    """Add up one key range over all blocks and answer each request; the first answer also carries the sizes of the range's models."""
    asked = [unpack_numbers(n, packed, 3) for n, packed in zip(requests["n"].to_pylist(), requests["packed"].to_pylist())]
    keys, place = np.unique(np.concatenate([np.cumsum(gaps, dtype=np.uint64) for gaps, *_ in asked]), return_inverse=True)
    background, target = (np.bincount(place, np.concatenate([a[i] for a in asked]), len(keys)) for i in (1, 2))
    words = keys % np.uint64(2) == 1
    sizes = [int(background[words].sum()), int(target[words].sum()), int(words.sum())]
    own = np.split(place, np.cumsum([len(gaps) for gaps, *_ in asked])[:-1])
    rest = [0] * (len(asked) - 1)
    return pa.table({**{name: requests[name] for name in ("block", "begin", "range", "n")},
                     "packed": [pack_numbers(background[at], target[at]) for at in own],
                     **{name: pa.array([size, *rest], pa.int64()) for name, size in zip(("background", "target", "vocabulary"), sizes)}})


def _losses(totals: tuple[int, int], vocabulary: int):
    """Score the documents of a block with the answers to its requests.

    A request covers the rows from ``begin`` to the next one's. Its keys are found again from the texts, in the order of the answers.
    """
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = docs.sort_by("row").combine_chunks()
        answers = answers.sort_by([("begin", "ascending"), ("range", "ascending")])
        counts: dict[int, list] = {0: []}
        for begin, n, packed in zip(*(answers[c].to_pylist() for c in ("begin", "n", "packed"))):
            counts.setdefault(begin, []).append(unpack_numbers(n, packed, 2))
        edges = [*np.searchsorted(np.asarray(docs["row"]), sorted(counts)), len(docs)]
        out = []
        for begin, first, last in zip(sorted(counts), edges[:-1], edges[1:]):
            model = np.concatenate([np.stack(c) for c in counts[begin]], axis=1).astype(np.float64) if counts[begin] else np.zeros((2, 0))
            rows, own, numbers = [], [], []
            for b in docs.slice(first, last - first).to_batches():
                for start, texts in text_blocks(b):
                    single, pair, offsets = _features(texts)
                    found, places = np.unique(np.concatenate([single, pair]), return_inverse=True)
                    rows.append((b.slice(start, len(texts)), offsets))
                    own.append(found)
                    numbers.append(np.split(places, 2))
            keys = np.unique(np.concatenate(own)) if own else []
            for (b, offsets), found, places in zip(rows, own, numbers):
                out.append(_scored(b, *(np.searchsorted(keys, found)[p] for p in places), offsets, model, totals, vocabulary))
        return pa.Table.from_batches(out)
    return run


def _scored(docs: pa.RecordBatch, single: np.ndarray, pair: np.ndarray, offsets: np.ndarray, model: np.ndarray,
            totals: tuple[int, int], vocabulary: int) -> pa.RecordBatch:
    n, member = np.diff(offsets), np.asarray(docs.column(2))
    owner = np.repeat(np.arange(len(docs)), n)
    own, own_pair = (_own_counts(owner, numbers, model.shape[1]) for numbers in (single, pair))
    opening = np.zeros(len(single), bool)
    opening[offsets[:-1][n > 0]] = True
    mean = []
    for i, seen in enumerate((np.ones(len(docs), bool), member)):
        less = seen[owner]
        alone = model[i, single] - less * own
        p = (alone + SMOOTHING) / ((totals[i] - seen * n)[owner] + SMOOTHING * vocabulary)
        context = np.concatenate([[0], alone[:-1]])[:len(alone)]
        both = model[i, pair] - less * own_pair
        p = np.where((context > 0) & ~opening, PAIR_SHARE * both / np.maximum(context, 1) + (1 - PAIR_SHARE) * p, p)
        mean.append(-np.bincount(owner, np.log(p), len(docs)) / np.maximum(n, 1))
    none = n == 0
    return pa.record_batch([
        docs.column(0), pa.array(n.astype(np.int64)), pa.array(member),
        pa.array(mean[1], mask=none), pa.array(mean[0], mask=none), pa.array(mean[1] - mean[0], mask=none)],
        ["doc_id", "n_words", "in_target", "target_loss", "background_loss", "score"])


def _own_counts(owner: np.ndarray, numbers: np.ndarray, size: int) -> np.ndarray:
    """For each word, how often its number occurs in its own text."""
    codes = owner * size + numbers
    order = np.argsort(codes)
    first = np.flatnonzero(np.diff(codes[order], prepend=-1))
    counts = np.diff(np.append(first, len(codes)))
    out = np.empty(len(codes), np.int64)
    out[order] = np.repeat(counts, counts)
    return out


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``n_words``, ``in_target``, ``target_loss``, ``background_loss`` and ``score``.

    ``target`` lists the ``doc_id`` of documents known to be good. Losses are natural logarithms per word; they are null
    for null texts and texts without words. Counts cover all documents. An empty table gives no rows.
    """
    good = target.select("doc_id").distinct().withColumn("in_target", F.lit(True))
    marked = docs.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left").withColumn("in_target", F.coalesce("in_target", F.lit(False)))
    # Texts are stored by block, where the answers for the block meet them.
    blocks = bucketed_for_run(marked.mapInArrow(
        _in_blocks, "doc_id long, text string, in_target boolean, block long, row long"), "scored-documents", "block")
    size = blocks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    requests = blocks.mapInArrow(_counted(1 + size // RANGE_BYTES), "block long, begin long, range long, n long, packed binary")
    known = store_for_run(requests.groupBy("range").applyInArrow(
        _summed, "block long, begin long, range long, n long, packed binary, background long, target long, vocabulary long"), "word-counts")
    background, target_size, vocabulary = (n or 0 for n in known.agg(*[F.sum(c) for c in ("background", "target", "vocabulary")]).first())
    return blocks.groupBy("block").cogroup(known.select("block", "begin", "range", "n", "packed").groupBy("block")).applyInArrow(
        _losses((background, target_size), vocabulary),
        "doc_id long, n_words long, in_target boolean, target_loss double, background_loss double, score double")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents against those that reviewers marked as good and not toxic."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    return score_documents(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")),
                           labels.where("quality = 1 AND toxic = 0"))
