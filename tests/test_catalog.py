"""Definition loading, lineage and catalog synchronization reports."""

from __future__ import annotations

from fleetwise.plans import catalog, definitions
from fleetwise.sources.tables import SCHEMAS

PROJECT = "proj"
# SQL texts and the direct references expected from them (default project "proj").
REFERENCE_CASES = [
    ("select * from `acme-prod.ops.trips` t", [("acme-prod", "ops", "trips")]),
    ("select * from ops.trips", [("proj", "ops", "trips")]),
    ("select * from [acme:ops.trips]", [("acme", "ops", "trips")]),
    ("select * from `acme`.`ops`.`trips`", [("acme", "ops", "trips")]),
    ("select * from ops.a JOIN ops.a on true", [("proj", "ops", "a"), ("proj", "ops", "a")]),
    ("select * from ops.a x, ops.b y", [("proj", "ops", "a")]),
    ("select * from (select 1 from ops.a)", []),
    ("select * from ops.a;", []),
    ("select * from trips", []),
    ("select 1 /* from ops.a */ -- join ops.b", []),
    ("select 1 # from ops.a", [("proj", "ops", "a")]),
    ("select extract(day from t.ts ) from ops.t", [("proj", "t", "ts"), ("proj", "ops", "t")]),
    ("SELECT *\nFROM\n  ops.trips\nWHERE 1=1", [("proj", "ops", "trips")]),
    ("select 1 from ops.a /* never closed", [("proj", "ops", "a")]),
    ("/*" + "x" * 200_000 + "*/ select 1 from ops.big ", [("proj", "ops", "big")]),
    ("from ds.xfrom a.b ", [("proj", "ds", "xfrom")]),
    ("select 1 from größe.straße\u2003join `日本-x`:a.b", [("proj", "größe", "straße"), ("日本-x", "a", "b")]),
    ("select 1 from ops:a from x.a.b join ops.a:b", []),
    ("select 1 from ops.a\n-- from ops.b\njoin ops.c", [("proj", "ops", "a"), ("proj", "ops", "c")]),
]


def test_reference_extraction_cases(spark):
    rows = [(f"sql/ds/v{i}.sql", text, len(text), None) for i, (text, _) in enumerate(REFERENCE_CASES)]
    files = spark.createDataFrame(rows, SCHEMAS["repo_files"])
    lineage = definitions.build_view_lineage(definitions.build_view_definitions(files), PROJECT)
    got = {}
    for r in lineage.collect():
        got.setdefault(r.view_name, []).append((r.position, (r.dep_project, r.dep_dataset, r.dep_table)))
    for i, (_, expected) in enumerate(REFERENCE_CASES):
        actual = [ref for _, ref in sorted(got.get(f"v{i}", []))]
        assert actual == expected, (i, actual, expected)


def test_definition_rules(spark):
    listing = [
        ("sql/ds/", ""),
        ("sql/ds/a.sql", "select 1"),
        ("sql/ds/sub/a.sql", "select 2"),
        ("sql/ds/zz/a.sql", "select 3"),
        ("sql/ds/b.SQL", "select 4"),
        ("sql/ds/c.sql.bak", "select 5"),
        ("sql/ds/d.sql", ""),
        ("sql/root.sql", "select 6"),
        ("sql/empty_folder/", ""),
        ("sql/Other/Mixed.sql", "select 7"),
        ("sql/ds/line.sql\n", "select 8"),
        ("sql/new\nline/b.sql", "select 9"),
        ("sql/ds/.sql", "select 10"),
    ]
    files = spark.createDataFrame([(p, c, len(c), None) for p, c in listing], SCHEMAS["repo_files"])
    defs = {(r.dataset, r.view_name): r.path for r in definitions.build_view_definitions(files).collect()}
    assert defs == {("ds", "a"): "sql/ds/zz/a.sql", ("Other", "Mixed"): "sql/Other/Mixed.sql",
                    ("new\nline", "b"): "sql/new\nline/b.sql", ("ds", ""): "sql/ds/.sql"}
    ignored = {r.path: r.reason for r in definitions.build_ignored_files(
        files, definitions.build_view_definitions(files)).collect()}
    assert ignored == {
        "sql/ds/a.sql": "shadowed", "sql/ds/sub/a.sql": "shadowed", "sql/ds/b.SQL": "suffix",
        "sql/ds/c.sql.bak": "suffix", "sql/ds/d.sql": "empty", "sql/root.sql": "root_level",
        "sql/ds/line.sql\n": "suffix",
    }
    managed = {r.dataset for r in definitions.build_managed_datasets(files).collect()}
    assert managed == {"ds", "empty_folder", "Other", "new\nline"}


def test_sql_folder_listing_feeds_definitions(spark, tmp_path):
    from fleetwise.sources.sql_folder import read_sql_folder

    root = tmp_path / "sql"
    (root / "ops" / "nested").mkdir(parents=True)
    (root / "ops" / "trips.sql").write_text("select * from raw.trips ")
    (root / "ops" / "nested" / "deep.sql").write_text("select * from raw.deep ")
    (root / "ops" / "notes.txt").write_text("not a view")
    (root / "top.sql").write_text("select 1")
    listing = read_sql_folder(spark, str(root))
    defs = definitions.build_view_definitions(listing)
    assert sorted((r.dataset, r.view_name) for r in defs.collect()) == [("ops", "deep"), ("ops", "trips")]


def test_sql_folder_shows_empty_folders_and_hidden_names(spark, tmp_path):
    from fleetwise.sources.sql_folder import read_sql_folder

    (tmp_path / "_ops").mkdir()
    (tmp_path / ".none" / "deeper").mkdir(parents=True)
    texts = {"_ops/_v.sql": "select 'é'\r\n", "_ops/.w.sql": "", "_ops/odd name#%20?.sql": "select 2", ".top": "x"}
    for path, text in texts.items():
        (tmp_path / path).write_bytes(text.encode())
    (tmp_path / "_ops" / "bytes.sql").write_bytes(b"a\xff")
    for root in (str(tmp_path), f"file:{tmp_path}", f"file://{tmp_path}/"):
        got = {r.path: (r.content, r.size_bytes) for r in read_sql_folder(spark, root).collect()}
        assert got == {f"sql/{path}": (text, len(text.encode())) for path, text in texts.items()} | {
            "sql/_ops/": ("", 0), "sql/.none/": ("", 0), "sql/.none/deeper/": ("", 0), "sql/_ops/bytes.sql": ("a\ufffd", 2)}
    (tmp_path / "empty").mkdir()
    assert read_sql_folder(spark, str(tmp_path / "empty")).count() == 0


def test_reachability_handles_cycles(spark):
    # a -> b -> c -> a is a cycle; d -> a enters it; a also reads a raw table.
    lineage = spark.createDataFrame(
        [("ds", "a", 0, "proj", "ds", "b"), ("ds", "b", 0, "proj", "ds", "c"), ("ds", "c", 0, "proj", "ds", "a"),
         ("ds", "d", 0, "proj", "ds", "a"), ("ds", "a", 1, "raw", "src", "t")],
        "dataset string, view_name string, position int, dep_project string, dep_dataset string, dep_table string",
    )
    defs = spark.createDataFrame([("ds", v, "", "") for v in "abcd"],
                                 "dataset string, view_name string, sql_text string, path string")
    got = {(r.view_name, r.dep_table): r.min_depth
           for r in catalog.build_transitive_view_lineage(lineage, defs, "proj").collect()}
    assert got[("a", "a")] == 3 and got[("d", "a")] == 1 and got[("d", "t")] == 2
    assert ("d", "d") not in got and got[("a", "t")] == 1 and got[("c", "t")] == 2
