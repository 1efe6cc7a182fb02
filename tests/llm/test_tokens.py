"""Token ids, token files and packing: exact agreement with the tokenizer, round trips and packing rules."""

from __future__ import annotations

import os
import random
import shutil
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetwise.llm import packing
from fleetwise.llm.mixing import in_training_order
from fleetwise.llm.packing import best_fit, crossover, evolve, pack_documents
from fleetwise.llm.token_files import TokenFile, encode_file, read_token_files, write_token_files
from fleetwise.llm.tokens import TextEncoder, tokenizer_path

# Made-up texts that join, split and repeat white space, contractions and scripts in odd ways.
PARTS = [" ", "\n", "\t", " ", "ab", "B", "'s", "'", "é", "12", "!", ".\n", "\r", "\x85", "\xa0", "漢", "²", "<|endoftext|>"]
ODD_TEXTS = ["", " ", "one", "a  b", "x \n y ", "word " * 900, "1234567890" * 300, None]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 60))) for _ in range(80)]
    texts += ["long " + " ".join(str(rng.random()) for _ in range(700))]
    rows = [(i * 3, text, i) for i, text in enumerate(texts)] + [(None, "no id", 0), (3, "same id", 0), (3, "same id", 0)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(5)


def test_pieces_give_the_ids_of_the_whole_text(library):
    encode, rng = TextEncoder(tokenizer_path(), remembered=50), random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(encode(text), "<u4").tolist() == library(text), repr(text)


def test_pieces_of_any_latin_or_typographic_character(library):
    encode, rng = TextEncoder(tokenizer_path()), random.Random(2)
    # Made-up texts; characters from U+0250 on are those that the encoder leaves to the library.
    characters = [chr(i) for i in range(0x260)] + list("–—‘’“”…€•\u2028漢Д") + [" "] * 60 + list("'stmdrevl\n") * 5
    for _ in range(5000):
        text = "".join(rng.choices(characters, k=rng.randint(0, 14)))
        assert np.frombuffer(encode(text), "<u4").tolist() == library(text), repr(text)


def test_known_pieces_are_not_encoded_again(monkeypatch):
    encode = TextEncoder(tokenizer_path())
    encode("I don't  know – “really”\n\nyes")

    class Unused:
        def __getattr__(self, name):
            raise AssertionError("encoded again")

    monkeypatch.setattr(encode, "_tokenizer", Unused())
    monkeypatch.setattr(encode, "_model", Unused())
    # The same pieces in other words.
    assert encode("I know't – don  know”\n\nyes")


def test_long_pieces_are_not_kept_in_memory(library):
    encode = TextEncoder(tokenizer_path())
    for text in ("漢" * 500, "a " + "漢" * 500, "ab" * 500, "7" * 500):
        assert np.frombuffer(encode(text), "<u4").tolist() == library(text)
    assert max(map(len, encode._pieces)) < 500


@pytest.mark.parametrize("values", [
    [], [7], list(range(600)), [5] * 256, [0] * 250 + [2**32 - 1] * 6, [2**32 - 1, 0] * 200,
    np.random.default_rng(5).integers(0, 2**17, 3000).tolist()])
def test_file_round_trip_and_random_access(values):
    values = np.array(values, np.uint32)
    file = TokenFile(encode_file(np.array([4]), np.array([len(values)]), values) + b"\n")
    assert file.values(0, len(values)).tolist() == values.tolist()
    for start, stop in [(0, 1), (255, 257), (300, 520)]:
        if stop <= len(values):
            assert file.values(start, stop).tolist() == values[start:stop].tolist()


def test_token_files_hold_every_document_in_order(spark, documents, library, tmp_path):
    rows, docs = documents
    write_token_files(docs, str(tmp_path / "files"), file_values=500)
    assert len(list((tmp_path / "files").glob("part-*"))) > 5
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array(library(text) + [0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted(map(tuple, read_token_files(spark, str(tmp_path / "files")).collect()), key=lambda r: r[1])
    assert got == expected
    # A job's id, which Spark puts into the file names, may look like the number of a file.
    (tmp_path / "again").mkdir()
    for file in (tmp_path / "files").glob("part-*"):
        task, number = file.name.split("-")[1], file.name.split("-")[-1]
        shutil.copy(file, tmp_path / "again" / f"part-{task}-0f0e1d2a-c123-4abc-c456-0123456789ab-{number}")
    assert sorted(map(tuple, read_token_files(spark, str(tmp_path / "again")).collect()), key=lambda r: r[1]) == expected


def test_packing_keeps_every_id_once_and_leaves_no_gap(documents, library):
    rows, docs = documents
    packed = [r.asDict() for r in pack_documents(docs, capacity=64).collect()]
    pieces = sorted((r["doc_id"] or -1, r["start"], r["piece"], r["length"], r["ids_crc32"]) for r in packed)
    expected = []
    for doc_id, text, _ in rows:
        ids, start, piece = library(text) + [2], 0, 0
        while start < len(ids):
            n = (len(ids) - start) % 64 or 64
            expected.append((doc_id or -1, start, piece, n, zlib.crc32(np.array(ids[start:start + n], "<u4").tobytes())))
            start, piece = start + n, piece + 1
    assert pieces == sorted(expected)
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in packed) // 64) + 1


def test_cells_evolve_in_tasks_of_their_own_in_every_epoch(spark, monkeypatch):
    monkeypatch.setattr(packing.deal_at_random, "__defaults__", (50,))
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('word ', int(id % 50)) AS text")
    plan = pack_documents(docs, capacity=64)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == packing.EPOCHS


def test_sequences_follow_the_training_order(spark, monkeypatch):
    monkeypatch.setattr(packing.deal_in_order, "__defaults__", (100,))
    rng = random.Random(8)
    # Made-up documents: two large sources at weights that differ from their sizes, some longer than a sequence.
    rows = [(i, "a" if i % 5 else "b", "word " * rng.choice([5, 20, 40, 150])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    ordered = in_training_order(docs, {"a": 1, "b": 1}, block_chars=2000)
    places = {r.doc_id: r.training_place for r in ordered.collect()}
    assert len(set(places.values())) == len(rows)
    # Rows arrive in another order than the training order.
    packed = pack_documents(ordered.repartition(7, "doc_id"), capacity=64, order="training_place").collect()
    rank = {doc_id: i for i, doc_id in enumerate(sorted(places, key=places.get))}
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.length, rank[r.doc_id]))
    leading = [max(sequences[k]) for k in sorted(sequences)]
    assert any(n == 64 for n, _ in leading) and any(n < 64 for n, _ in leading)
    assert [p for _, p in leading] == sorted(p for _, p in leading)
    assert max(max(p) - min(p) for p in ([x for _, x in s] for s in sequences.values())) < 300
    source = {i: s for i, s, _ in rows}
    early = sorted(packed, key=lambda r: r.sequence_id)[:600]
    share = sum(r.length for r in early if source[r.doc_id] == "b") / sum(r.length for r in early)
    assert 0.4 < share < 0.6


def test_empty_table_packs_and_writes_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty).count() == 0
    assert pack_documents(empty.selectExpr("*", "0 AS place"), order="place").count() == 0
    write_token_files(empty, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_crossover_keeps_each_item_once():
    rng = random.Random(2)
    lengths = [rng.randint(1, 100) for _ in range(300)]
    mother = best_fit(list(range(300)), lengths, 100, [])
    father = best_fit(sorted(range(300), key=lambda k: -lengths[k]), lengths, 100, [])
    child = crossover(mother, father, lengths, 100, rng)
    assert sorted(k for items in child for k in items) == list(range(300))
    assert all(sum(lengths[k] for k in items) <= 100 for items in child)


def test_evolution_saves_sequences_against_best_fit_decreasing():
    rng, plain, evolved = random.Random(4), 0, 0
    for seed in range(20):
        # Thirty sequences' worth of pieces that fit together exactly.
        lengths = []
        for _ in range(30):
            a, b = sorted(rng.sample(range(1, 100), 2))
            lengths += [a, b - a, 100 - b]
        plain += len(best_fit(sorted(range(90), key=lambda k: -lengths[k]), lengths, 100, []))
        evolved += len(evolve(lengths, 100, seed, population=8, generations=20))
    assert 600 <= evolved < plain


def test_default_search_goes_beyond_two_generations():
    rng, short, usual = random.Random(4), 0, 0
    for seed in range(150):
        # Ten sequences' worth of pieces that fit together exactly.
        lengths = []
        for _ in range(10):
            a, b = sorted(rng.sample(range(1, 100), 2))
            lengths += [a, b - a, 100 - b]
        short += len(evolve(lengths, 100, seed, generations=2))
        usual += len(evolve(lengths, 100, seed))
    assert usual < short


def test_default_vocabulary_comes_from_the_environment():
    assert tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])
    assert tokenizer_path("/some/file.json") == "/some/file.json"
