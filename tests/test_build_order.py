"""Build order of views: long chains, cycles and views behind them, against a search view by view."""

from __future__ import annotations

import random

import pytest

from fleetwise.plans.build_order import build_view_build_order

DEFINITIONS = "dataset string, view_name string, sql_text string, path string"
LINEAGE = "dataset string, view_name string, position int, dep_project string, dep_dataset string, dep_table string"


def _order(spark, n, reads, extra=()):
    definitions = spark.createDataFrame([("ds", f"v{i}", "", "") for i in range(n)], DEFINITIONS)
    lineage = spark.createDataFrame([("ds", f"v{a}", 0, "proj", "ds", f"v{b}") for a, b in reads] + list(extra), LINEAGE)
    rows = build_view_build_order(definitions, lineage, "proj").collect()
    assert len(rows) == n
    return {int(r.view_name[1:]): (r.status, r.build_level, r.n_reads) for r in rows}


def _by_hand(n, reads):
    below = {i: {b for a, b in reads if a == i} for i in range(n)}

    def reached(i):
        seen, waiting = set(), list(below[i])
        while waiting:
            at = waiting.pop()
            if at not in seen:
                seen.add(at)
                waiting += below[at]
        return seen

    behind = {i: reached(i) for i in range(n)}
    cycle = {i for i in range(n) if i in behind[i]}
    levels = {}

    def level(i):
        if i not in levels:
            levels[i] = max((level(b) + 1 for b in below[i]), default=0)
        return levels[i]

    return {i: ("cycle", None, len(below[i])) if i in cycle else ("blocked", None, len(below[i])) if behind[i] & cycle
            else ("ordered", level(i), len(below[i])) for i in range(n)}


@pytest.mark.parametrize("seed,n,edges", [(1, 30, 25), (2, 40, 50), (3, 25, 60), (4, 12, 0)])
def test_random_graphs(spark, seed, n, edges):
    rng = random.Random(seed)
    reads = [(rng.randrange(n), rng.randrange(n)) for _ in range(edges)]
    assert _order(spark, n, reads) == _by_hand(n, reads)


def test_cycles_behind_cycles(spark):
    # Two rings with a path between them, a view that reads itself, and views before and behind.
    reads = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 5), (5, 4), (6, 0), (5, 7), (8, 8), (9, 8), (9, 7), (10, 7)]
    assert _order(spark, 11, reads) == _by_hand(11, reads)


def test_long_chain_with_branches(spark):
    n = 5000
    reads = [(i, i - 1) for i in range(1, n)] + [(i, i // 2) for i in range(2, n, 7)]
    got = _order(spark, n, reads)
    assert all(got[i][:2] == ("ordered", i) for i in range(n))


def test_only_defined_views_of_the_project_count(spark):
    extra = [("ds", "v0", 1, "proj", "ds", "undefined"), ("ds", "v0", 2, "raw", "ds", "v1"), ("ds", "v0", 3, "proj", "ds", "v1"),
             ("ds", "v0", 4, "proj", "ds", "v1"), ("ds", "v1", 0, "proj", "DS", "v0")]
    assert _order(spark, 2, [], extra) == {0: ("ordered", 1, 1), 1: ("ordered", 0, 0)}
