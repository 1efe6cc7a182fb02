"""Dependencies over time after random changes in several runs, against a search on every day."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from fleetwise.operators.table_set import TableSet
from fleetwise.plans.dependency_history import dependency_history, update_dependencies

LAST = 24


def _reads(content):
    return {tuple(word.split(".")) for word in content.split()[1::2]}


def _on_day(changes, day):
    files = {}
    for path, at, content in sorted(changes, key=lambda c: c[1]):
        if at <= day:
            files[path] = content
    views = {(p.split("/")[1], p.split("/")[-1][:-4]): _reads(files[p]) for p in sorted(files) if files[p]}
    found = set()
    for view in views:
        waiting, seen = list(views[view]), set()
        while waiting:
            at = waiting.pop()
            if at not in seen:
                seen.add(at)
                waiting += views.get(at, ())
        found |= {(*view, "p", *node) for node in seen}
    return found


def _by_hand(changes):
    rows, open_since = [], {}
    for day in range(LAST + 2):
        now = _on_day(changes, day)
        for pair in [p for p in open_since if p not in now]:
            rows.append((*pair, open_since.pop(pair), day - 1))
        for pair in now:
            open_since.setdefault(pair, day)
    return sorted([*rows, *((*pair, first, None) for pair, first in open_since.items())], key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_changes_in_three_runs(spark, seed):
    rng = random.Random(seed)
    # Several paths define the same view; some texts are empty, and null means deleted.
    paths = [f"sql/d{i % 2}/{sub}v{i}.sql" for i in range(9) for sub in ("", "sub/")]
    changes = {(rng.choice(paths), rng.randint(0, LAST)): rng.choice([None, None, "", *[
        " ".join(f"FROM d{n % 2}.v{n}" for n in rng.sample(range(11), rng.randint(1, 2))) for _ in range(6)]]) for _ in range(60)}
    changes = [(path, day, content) for (path, day), content in changes.items()]
    store = TableSet(spark, tempfile.mkdtemp(prefix="dependencies-"))
    for first, last in ((0, 7), (8, 8), (9, LAST), (LAST, LAST)):
        part = [c for c in changes if first <= c[1] <= last]
        update_dependencies(store, spark.createDataFrame(part, "path string, day int, content string"), "p")
        number = lambda day: None if day is None else (day - dt.date(1970, 1, 1)).days
        got = sorted(((*r[:5], number(r.valid_from), number(r.valid_to)) for r in dependency_history(store).collect()), key=str)
        assert got == _by_hand([c for c in changes if c[1] <= last])
