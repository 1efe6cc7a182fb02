"""Access through chains of authorized views, worked out by hand."""

from __future__ import annotations

from fleetwise.operators.reachability import reachable_nodes
from fleetwise.plans.data_access import build_indirect_data_access

LINEAGE = "dataset string, view_name string, position int, dep_project string, dep_dataset string, dep_table string"
ACCESS = "project string, dataset string, entity_type string, entity_id string, view_project string, view_dataset string, view_name string"


def _view(project, dataset, view_dataset, view_name):
    return project, dataset, "view", None, "p", view_dataset, view_name


def test_chains_of_views(spark):
    lineage = spark.createDataFrame([
        ("a", "v1", 0, "p", "b", "v2"), ("a", "v1", 1, "p", "b", "v2"), ("b", "v2", 0, "raw", "c", "t"), ("b", "v2", 1, "p", "a", "v1"),
        ("a", "v3", 0, "raw", "c", "hidden"), ("a", "v4", 0, "raw", "d", "u"), ("b", "v5", 0, "raw", "d", "u")], LINEAGE)
    access = spark.createDataFrame([
        _view("p", "b", "a", "v1"), _view("p", "b", "a", "v1"), _view("raw", "c", "b", "v2"), _view("p", "a", "b", "v2"),
        _view("raw", "d", "b", "v5"), _view("raw", "d", "a", "V4"),
        ("p", "a", "groupByEmail", "ann", None, None, None), ("p", "a", "groupByEmail", "ben", None, None, None),
        ("raw", "c", "groupByEmail", "ben", None, None, None), ("p", "b", "specialGroup", "owners", None, None, None),
        ("p", "b", "specialGroup", None, None, None, None)], ACCESS)
    got = sorted(tuple(r) for r in build_indirect_data_access(lineage, access, "p").collect())
    assert got == [
        ("groupByEmail", "ann", "p", "b", "v2", 1), ("groupByEmail", "ann", "raw", "c", "t", 2),
        ("groupByEmail", "ben", "p", "b", "v2", 1),
        ("specialGroup", "p:owners", "p", "a", "v1", 1), ("specialGroup", "p:owners", "raw", "c", "t", 1), ("specialGroup", "p:owners", "raw", "d", "u", 1)]


def test_distances_on_a_ring_with_a_tail(spark):
    # 0 -> 1 -> ... -> 10 -> 0, and 5 -> 20 -> 21.
    edges = [(i, (i + 1) % 11) for i in range(11)] + [(5, 20), (20, 21)]
    got = {(r.a, r.b): r.min_depth for r in reachable_nodes(spark.createDataFrame(edges, "a int, b int"), ["a"], ["b"]).collect()}
    expected = {(i, j): (j - i) % 11 or 11 for i in range(11) for j in range(11)}
    expected |= {(i, 20 + k): (5 - i) % 11 + 1 + k for i in range(11) for k in range(2)} | {(20, 21): 1}
    assert got == expected
