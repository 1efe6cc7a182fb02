"""View definitions: loading them from a folder listing and reading their table references.

A folder of SQL files defines the warehouse views: the first folder below the
root names the dataset, the file stem names the view, and deeper folders only
flatten. These jobs turn a listing of that folder into one row per deployable
view, strip comments from the SQL text and extract each view's direct table
references in order -- all as Spark expressions over the text column, so a
warehouse-wide corpus of definitions is processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators.latest import latest_per_key
from fleetwise.sources.tables import read_table

# The project whose datasets the definition folder mirrors (the managed project).
DEFAULT_PROJECT = "orbit-analytics"

ROOT = "sql/"
# Comments: a block comment that has a closing mark, else a line comment up to the line feed.
COMMENT_PATTERN = r"(?s)/\*.*?\*/|--[^\n]*"

# The parts of a table name between its separators. A first part may follow an opening quote.
PROJECT_PART = r"(?U)^[`\[]?\w[\w-]+`?\z"
FIRST_DATASET_PART = r"(?U)^[`\[]?`?\w+`?\z"
DATASET_PART = r"(?U)^`?\w+`?\z"
TABLE_PART = r"(?U)^`?\w+[`\]]?\z"


def definition_candidates(files: DataFrame) -> DataFrame:
    """The files whose place and name make them definitions, with ``dataset`` and ``view_name``; ``content`` becomes ``sql_text``."""
    parts = F.split("path", "/")
    return files.where(F.col("path").startswith(ROOT) & F.col("path").endswith(".sql") & (F.size(parts) > 2)).select(
        F.get(parts, F.lit(1)).alias("dataset"), F.regexp_replace(F.element_at(parts, -1), r"\.sql\z", "").alias("view_name"),
        *files.columns).withColumnRenamed("content", "sql_text")


def build_view_definitions(repo_files: DataFrame) -> DataFrame:
    """One row per deployable (dataset, view_name) with its SQL text and chosen path.

    A definition is a non-empty file ending exactly in ``.sql`` with at least one
    folder below the root. When several files of one dataset share a stem, the
    greatest path wins.
    """
    candidates = definition_candidates(repo_files.select("path", "content")).where("sql_text <> ''")
    return latest_per_key(candidates, ["dataset", "view_name"], "path").select(
        "dataset", "view_name", "sql_text", "path"
    )


def build_managed_datasets(repo_files: DataFrame) -> DataFrame:
    """Every first-level folder below the root, including empty folders and folder markers."""
    return (
        repo_files.where(F.col("path").startswith(ROOT) & (F.size(F.split("path", "/")) > 2))
        .select(F.get(F.split("path", "/"), F.lit(1)).alias("dataset"))
        .distinct()
    )


def strip_comments(text):
    """Remove block comments (that close) and line comments in one left-to-right pass.

    String literals and ``#`` are not special; removed text is replaced by nothing.
    """
    return F.regexp_replace(text, COMMENT_PATTERN, "")


def build_stripped(definitions: DataFrame) -> DataFrame:
    return definitions.select("dataset", "view_name", strip_comments(F.col("sql_text")).alias("stripped_text"))


def _names_a_table(name: Column) -> Column:
    """Whether a word is ``[project(: or .)]dataset.table``, with each part in back quotes or the whole in brackets."""
    parts = F.split(name, "[:.]", -1)
    two = (F.size(parts) == 2) & F.get(parts, F.lit(0)).rlike(FIRST_DATASET_PART)
    three = (F.size(parts) == 3) & F.get(parts, F.lit(0)).rlike(PROJECT_PART) & F.get(parts, F.lit(1)).rlike(DATASET_PART)
    return (two | three) & F.element_at(parts, -1).rlike(TABLE_PART) & name.rlike(r"\.[^:.]*\z")


def build_view_lineage(definitions: DataFrame, default_project: str = DEFAULT_PROJECT) -> DataFrame:
    """Direct table references of each view, in text order, duplicates kept.

    A reference is a word that names a table after a word that ends in FROM or JOIN. A word taken as a name
    does not introduce the next one, even if it ends in such letters.
    """
    words = definitions.select("dataset", "view_name", F.split(strip_comments(F.col("sql_text")), r"(?U)\s+", -1).alias("words"))
    found = F.filter(
        F.transform("words", lambda word, i: F.struct(i.alias("at"), word.alias("name"), F.get("words", i - 1).alias("before"))),
        lambda x: x["before"].rlike(r"(?i)(?:from|join)\z") & _names_a_table(x["name"]))
    taken = F.aggregate(
        found, F.array().cast("array<struct<at:int,name:string>>"),
        lambda kept, x: F.when(F.coalesce(F.try_element_at(kept, F.lit(-1))["at"] == x["at"] - 1, F.lit(False)), kept).otherwise(
            F.concat(kept, F.array(F.struct(x["at"].alias("at"), x["name"].alias("name"))))))
    # An inner explode would have Spark test for empty arrays first, and so read every text twice.
    refs = words.select("dataset", "view_name", F.posexplode_outer(taken).alias("position", "ref")).where("position IS NOT NULL")
    parts = F.split(F.regexp_replace("ref.name", r"[`\[\]]", ""), "[:.]")
    return refs.select(
        "dataset",
        "view_name",
        F.col("position").cast("int").alias("position"),
        F.when(F.size(parts) == 3, F.get(parts, F.lit(0))).otherwise(default_project).alias("dep_project"),
        F.element_at(parts, -2).alias("dep_dataset"),
        F.element_at(parts, -1).alias("dep_table"),
    )


def build_ignored_files(repo_files: DataFrame, definitions: DataFrame) -> DataFrame:
    """Files that do not become views, with the first reason that applies."""
    chosen = definitions.select("path", F.lit(True).alias("_chosen"))
    files = repo_files.where(~F.col("path").endswith("/")).join(chosen, on="path", how="left_anti")
    reason = (
        F.when((F.size(F.split("path", "/")) < 3) | ~F.col("path").startswith(ROOT), F.lit("root_level"))
        .when(~F.col("path").endswith(".sql"), F.lit("suffix"))
        .when(F.col("content") == F.lit(""), F.lit("empty"))
        .otherwise(F.lit("shadowed"))
    )
    return files.select("path", reason.alias("reason"))


# Table-level jobs ---------------------------------------------------------------------


def view_definition_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per deployable view from the SQL folder listing."""
    return build_view_definitions(read_table(spark, base_dir, "repo_files"))


def sql_comment_strip(spark: SparkSession, base_dir: str) -> DataFrame:
    """View SQL text with block and line comments removed."""
    return build_stripped(view_definition_load(spark, base_dir))


def view_lineage(spark: SparkSession, base_dir: str, default_project: str = DEFAULT_PROJECT) -> DataFrame:
    """Direct table references of each view."""
    return build_view_lineage(view_definition_load(spark, base_dir), default_project)


def ignored_definition_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files in the SQL folder that do not become views, and why."""
    files = read_table(spark, base_dir, "repo_files")
    return build_ignored_files(files, build_view_definitions(files))
