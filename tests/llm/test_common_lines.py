"""Removal of lines that many documents share, against counting by hand."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fleetwise.llm.common_lines import LineRuns, remove_common_lines

SPACE = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few different lines, with white space, capitals, empty lines and repeated rows."""
    rng = random.Random(4)
    lines = [f"Line {i}" for i in range(60)] + ["", " ", "\t", "ÉTÉ", "été", " LINE 3 ", "line 3\r", "a\xa0", "a", "x\x1c", "x"]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12))) for _ in range(120)]
    texts += [None, "", "\n", "\n\n", "Line 1", "Line 1\n", "\nLine 1", "only here " * 3000, "Line 2\n" * 500]
    rows = [(i * 3 if i % 50 else None, text, "x", 1) for i, text in enumerate(texts)]
    return rows + [(7, "again\nline 5", "x", 1)] * 11


@pytest.mark.parametrize("deliveries", [1, 4, 9])
def test_common_lines_leave_every_document(spark, rows, deliveries):
    count = Counter(k for _, text, *_ in rows for k in {_key(line) for line in (text or "").split("\n")} if k)
    expected = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if count[_key(line)] < 10]
        expected.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, common string, line long").repartition(5)
    got = [tuple(r) for r in remove_common_lines(docs, 10, deliveries).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(r[2] for r in got) and any(not r[2] for r in got)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_runs_are_merged_without_moving_them(spark):
    runs = LineRuns(min_documents=3, level_runs=2)
    for part in range(5):
        runs.add(spark.createDataFrame([(line,) for line in (1, 1, 2, 10 + part)], "line long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    common = runs.common()
    assert {(r.line, r.documents >= 3) for r in common.collect()} == {(1, True), (2, True)}
    assert "Exchange" not in common._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark):
    assert remove_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
