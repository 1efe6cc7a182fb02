"""All upstream dependencies of each view over time, kept up to date as definition files come, change and go.

Days are whole numbers and intervals include both ends. What holds until further notice ends on ``OPEN_END``. The stored tables are
the files and direct references as of now, and every dependency with the days it held. A run works on the views whose files
changed and those that depend on them; all others keep their rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.operators.coverage import longest_runs
from fleetwise.operators.table_set import TableSet
from fleetwise.plans.definitions import DEFAULT_PROJECT, build_view_lineage, definition_candidates
from fleetwise.session import store_for_run

OPEN_END = 10_000_000
VIEW = ["dataset", "view_name"]
DEPENDENCY = ["dep_project", "dep_dataset", "dep_table"]
PAIR = VIEW + DEPENDENCY
_TABLES = {
    "files": "path string, content string",
    "references": ", ".join(f"{c} string" for c in PAIR),
    "dependencies": ", ".join(f"{c} string" for c in PAIR) + ", first int, last int",
}


def _file_times(files: DataFrame, changes: DataFrame, begin: int) -> DataFrame:
    """The days from ``begin`` on which each file has each content."""
    known = files.select("path", F.lit(begin).alias("day"), F.struct(F.lit(0).alias("order"), "content").alias("state"))
    new = changes.select("path", "day", F.struct(F.lit(1).alias("order"), "content").alias("state"))
    days = known.unionByName(new).groupBy("path", "day").agg(F.max("state").alias("state"))
    following = F.lead("day").over(Window.partitionBy("path").orderBy("day"))
    return days.select("path", "state.content", F.col("day").alias("first"), F.coalesce(following - 1, F.lit(OPEN_END)).alias("last")).where(
        "content IS NOT NULL")


def _references_over_time(times: DataFrame, project: str) -> DataFrame:
    """What each view reads directly, and when. Among files of one name the greatest path present on a day counts."""
    files = definition_candidates(times).where("sql_text <> ''")
    turns = files.select(*VIEW, F.explode(F.array("first", F.col("last") + 1)).alias("at")).distinct()
    spans = turns.withColumn("until", F.lead("at").over(Window.partitionBy(*VIEW).orderBy("at")) - 1).where("until IS NOT NULL")
    chosen = spans.join(files, VIEW).where("at BETWEEN first AND last").groupBy(*VIEW, "at", "until").agg(
        F.max_by("sql_text", "path").alias("sql_text"))
    read = build_view_lineage(chosen.select("dataset", F.struct("view_name", "at", "until").alias("view_name"), "sql_text"), project)
    return longest_runs(read.select("dataset", "view_name.view_name", *DEPENDENCY, F.col("view_name.at").alias("first"),
                                    F.col("view_name.until").alias("last")), PAIR, "first", "last")


def _followed(direct: DataFrame, settled: DataFrame, project: str) -> DataFrame:
    """Direct references and all that follows from them on the same days. Each round doubles the number of steps covered."""
    found, before = direct, None
    while True:
        found = store_for_run(found, "dependencies-found")
        state = found.agg(F.count("*"), F.sum(F.xxhash64(*PAIR, "first", "last").cast("decimal(38,0)"))).first()
        if state == before:
            return found
        before = state
        onward = found.unionByName(settled).select(
            F.lit(project).alias("dep_project"), F.col("dataset").alias("dep_dataset"), F.col("view_name").alias("dep_table"),
            F.struct(*DEPENDENCY).alias("next"), F.col("first").alias("next_first"), F.col("last").alias("next_last"))
        further = found.join(onward, DEPENDENCY).select(
            *VIEW, "next.*", F.greatest("first", "next_first").alias("first"), F.least("last", "next_last").alias("last"))
        found = longest_runs(found.unionByName(further), PAIR, "first", "last")


def update_dependencies(store: TableSet, changes: DataFrame, project: str = DEFAULT_PROJECT) -> None:
    """Take changes of the definition folder into the stored dependencies, in one commit.

    ``changes`` has ``path``, ``day`` and the file's ``content`` from that day on, null if it is deleted; one row per path and day. No
    change may lie before one of an earlier run. Applying the same changes again leaves the same dependencies.
    """
    spark = changes.sparkSession
    begin = changes.agg(F.min("day")).first()[0]
    if begin is None:
        return
    stored = store.read() or {name: spark.createDataFrame([], schema) for name, schema in _TABLES.items()}
    times = store_for_run(_file_times(stored["files"], changes, begin), "definition-times")
    touched = store_for_run(definition_candidates(changes).select(*VIEW).distinct(), "changed-views")
    names = definition_candidates(times).select(*VIEW, "path").join(touched, VIEW, "left_semi").select("path").distinct()
    new = _references_over_time(times.join(names, "path", "left_semi"), project)
    same = stored["references"].join(touched, VIEW, "left_anti").select(*PAIR, F.lit(begin).alias("first"), F.lit(OPEN_END).alias("last"))
    direct = store_for_run(new.unionByName(same), "direct-references")

    old = stored["dependencies"]
    changed = touched.select(F.lit(project).alias("dep_project"), F.col("dataset").alias("dep_dataset"), F.col("view_name").alias("dep_table"))
    behind = old.where(F.col("last") >= begin - 1).join(changed, DEPENDENCY, "left_semi").select(*VIEW)
    affected = store_for_run(touched.unionByName(behind).distinct(), "affected-views")
    settled = old.where(F.col("last") == OPEN_END).join(affected, VIEW, "left_anti")
    found = _followed(direct.join(affected, VIEW, "left_semi"), settled, project)
    past = old.join(affected, VIEW, "left_semi").withColumn("last", F.least("last", F.lit(begin - 1)))
    store.commit({
        "files": times.where(F.col("last") == OPEN_END).select("path", "content"),
        "references": direct.where(F.col("last") == OPEN_END).select(*PAIR),
        "dependencies": reduce(DataFrame.unionByName, [
            old.join(affected, VIEW, "left_anti"), longest_runs(past.unionByName(found), PAIR, "first", "last")]),
    })


def dependency_history(store: TableSet) -> DataFrame:
    """Each dependency with the first and last day of every time it held; the last day is null while it does."""
    return store.read()["dependencies"].select(
        *PAIR, F.date_from_unix_date("first").alias("valid_from"),
        F.date_from_unix_date(F.when(F.col("last") < OPEN_END, F.col("last"))).alias("valid_to"))
