"""The dataset manifest against a tree built by hand from all rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from fleetwise.llm.manifest import node_places, prove_documents, tree_height, write_log

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree string, received string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _hash(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def _climb(nodes, proofs):
    """The root above nodes; ``proofs`` gets, for each of them, its siblings of every level."""
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for first in runs:
            for k in range(first, min(first + 8, len(nodes))):
                for i in members[k]:
                    proofs[i] += nodes[first:k] + nodes[k + 1:first + 8]
        members = [[i for m in members[a:a + 8] for i in m] for a in runs]
        nodes = [_hash(*nodes[a:a + 8]) for a in runs]
    return nodes[0]


def _expected(rows):
    groups = {}
    for r in rows:
        leaf = _leaf(r[0], r[3], r[2], r[4], r[1])
        groups.setdefault(r[2], []).append(((r[0] is not None, r[0] or 0), leaf, r))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots, inner = [], {}
    for name in names:
        groups[name].sort(key=lambda x: x[:2])
        inner[name] = [[] for _ in groups[name]]
        subroots.append(_climb([leaf for _, leaf, _ in groups[name]], inner[name]))
    outer = [[] for _ in names]
    root = _climb(subroots, outer)
    return root, sorted(((r[0], leaf, subroot, root, _hash(*proof, *top), r[1] == r[6]) for name, subroot, top in zip(names, subroots, outer)
                         for (_, leaf, r), proof in zip(groups[name], inner[name])), key=str)


def _rows(n, langs):
    return [(i * 7 % 10007, f"Text {i} é", langs[i % len(langs)], "s" if i % 9 else None, i, "x", f"Text {i} é" if i % 3 else "changed") for i in range(n)]


@pytest.mark.parametrize("rows", [
    _rows(4700, ["de"]), _rows(700, ["en", "en", "fr", None, "", "é", "=x", "en", "a", "b", "c", "d"]), _rows(1, [None]),
    [*_rows(20, ["en", None]), *_rows(3, ["en"]), (None, None, None, None, None, None, None), (5, "", "en", "", 0, "", "")]])
def test_proofs_match_a_tree_built_by_hand(spark, rows):
    root, expected = _expected(rows)
    got = prove_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), {"text": "received"}).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got), key=str) == expected
    assert all((r.folded_root == root) == r.verified for r in got)


def test_empty_table_has_no_proofs(spark):
    assert prove_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 64, 65, 100, 513])
def test_places_follow_from_sizes_alone(leaves):
    height = tree_height(leaves)
    nodes = [i.to_bytes(32, "big") for i in range(leaves)]
    log = write_log(nodes, height)
    for level in range(height + 1):
        places = node_places(level, np.arange(len(nodes)), leaves, height)
        assert [log[p * 32:p * 32 + 32] for p in places.tolist()] == nodes
        nodes = [hashlib.sha256(b"".join(nodes[i:i + 8]).hex().encode()).digest() for i in range(0, len(nodes), 8)]
