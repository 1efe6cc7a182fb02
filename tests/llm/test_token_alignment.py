"""Token alignment against a comparison of every pair of tokens of each text."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetwise.llm.token_alignment import PIECE_FILE, Alignment, align_documents
from fleetwise.llm.tokens import byte_symbols, tokenizer_path

# Made-up texts that mix scripts, white space and marks that the vocabularies treat specially.
PARTS = [" ", " ", "\n", "\t", "ab", "Berlin", "'s", "é", "12", "!", ".\n", "\xa0", "漢字", "<s>", "<|endoftext|>", "🙂", "house", "\x00"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  b", "one two two", "▁", "x ▁y", "word " * 50, "unüblich " * 9, "\r\n"]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    return [(i, text, 0) for i, text in enumerate(texts)] + [(None, "one two", 0), (4, "a", 0)]


def _tokens(rows):
    a_model, b_model = Tokenizer.from_file(tokenizer_path()), SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    a_model.encode_special_tokens = True
    byte = {symbol: bytes([b]) for b, symbol in byte_symbols().items()}
    for doc_id, text, _ in rows:
        a = [(i, b"".join(byte[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = []
        for i in b_model.encode(text or ""):
            name = b_model.id_to_piece(i)
            b.append((i, bytes([int(name[3:5], 16)]) if b_model.is_byte(i) else name.replace("▁", " ").encode()))
        whole = (" " + text).encode() if text else b""
        yield doc_id, *((a, b) if b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else ([], []))


def _spans(tokens):
    end = 0
    for i, content in tokens:
        yield i, end, end + len(content)
        end += len(content)


def test_alignment_matches_comparing_every_pair(spark, rows):
    found, pairs = [], Counter()
    for doc_id, a, b in _tokens(rows):
        a, b = list(_spans(a)), list(_spans(b))
        links = [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e]
        pairs.update(links)
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start < e <= end) for side in (a, b)))
            start = end
        found.append((doc_id, len(a), len(b), links, ";".join(groups), len(groups)))
    best = {}
    for (_, j), n in pairs.items():
        best[j] = max(best.get(j, 0), n)
    expected = [(doc_id, a, b, n, len(links), groups, sum(pairs[p] == best[p[1]] for p in links), sum(pairs[p] for p in links))
                for doc_id, a, b, links, groups, n in found]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair long").repartition(3)
    for size in (300, 1 << 20):
        got = [tuple(r) for r in align_documents(docs, block_bytes=size).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(e[1] == 0 for e in expected) > 3


def test_links_through_groups_and_bytes():
    # A ends at 2, 5, 6, 9 and B at 1, 2, 6, 9: three groups.
    alignment = Alignment(np.array([2, 5, 6, 9]), np.array([1, 2, 6, 9]))
    assert alignment.group_ends.tolist() == [2, 6, 9]
    assert [x.tolist() for x in alignment.overlaps()] == [[0, 0, 1, 2, 3], [0, 1, 2, 2, 3], [1, 1, 3, 1, 3]]
    assert [x.tolist() for x in alignment.group_links()] == [[0, 0, 1, 2, 3], [0, 1, 2, 2, 3]]
    one = Alignment(np.array([2, 6]), np.array([3, 6]))
    assert [x.tolist() for x in one.overlaps()[:2]] == [[0, 1, 1], [0, 0, 1]]
    assert [x.tolist() for x in one.group_links()] == [[0, 0, 1, 1], [0, 1, 0, 1]]


def test_empty_table(spark):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
