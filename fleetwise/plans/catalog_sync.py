"""Bringing a stored copy of the warehouse catalog in line with a folder of view definitions.

The copy consists of the three inventories: datasets, objects and access entries. A run reads the folder, decides on all changes
against the copy as it is, and stores the changed inventories with one commit. Nothing in a warehouse is touched; the copy
shows what a synchronization leaves behind, and a second run finds nothing to create or drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators.table_set import TableSet
from fleetwise.plans.catalog import build_view_sync_change_set
from fleetwise.plans.definitions import DEFAULT_PROJECT, build_managed_datasets, build_view_definitions, build_view_lineage
from fleetwise.session import store_for_run
from fleetwise.sources.sql_folder import read_sql_folder

CATALOG_TABLES = ("catalog_objects", "catalog_datasets", "dataset_access")
DEFAULT_LOCATION = "EU"


def apply_change_set(changes: DataFrame, catalog: dict[str, DataFrame], project: str = DEFAULT_PROJECT,
                     location: str = DEFAULT_LOCATION) -> dict[str, DataFrame]:
    """The three inventories after all steps of a change set, in their order.

    A grant adds an access entry to its target dataset. Dropping a dataset comes last and takes its objects and access entries with
    it, those just added included. An updated view keeps its entry and type.
    """
    now = F.current_timestamp().cast("timestamp_ntz")
    own = F.lit(project)

    def step(action: str, *columns: str) -> DataFrame:
        return changes.where(F.col("action") == action).select(own.alias("project"), *columns).distinct()

    def in_shape_of(name: str, rows: DataFrame) -> DataFrame:
        fields = catalog[name].schema
        return rows.select([(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])

    dropped = step("drop_dataset", "dataset")
    created = step("create_dataset", "dataset").withColumns({"location": F.lit(location), "created_at": now})
    views = step("create_view", "dataset", F.col("view_name").alias("object_name")).withColumns(
        {"object_type": F.lit("VIEW"), "created_at": now, "modified_at": now})
    target = F.split("target", r"\.", 2)
    grants = changes.where("action = 'grant'").select(
        F.get(target, F.lit(0)).alias("project"), F.get(target, F.lit(1)).alias("dataset"), F.lit("view").alias("entity_type"),
        own.alias("view_project"), F.col("dataset").alias("view_dataset"), "view_name").distinct()
    gone = step("drop_view", "dataset", F.col("view_name").alias("object_name"))
    after = {
        "catalog_datasets": catalog["catalog_datasets"].unionByName(in_shape_of("catalog_datasets", created)),
        "catalog_objects": catalog["catalog_objects"].join(gone, ["project", "dataset", "object_name"], "left_anti").unionByName(
            in_shape_of("catalog_objects", views), allowMissingColumns=True),
        "dataset_access": catalog["dataset_access"].unionByName(in_shape_of("dataset_access", grants)),
    }
    return {name: table.join(dropped, ["project", "dataset"], "left_anti").select(catalog[name].columns) for name, table in after.items()}


def sync_definition_folder(spark: SparkSession, root_dir: str, copy: TableSet, project: str = DEFAULT_PROJECT) -> tuple[DataFrame, DataFrame]:
    """Mirror the folder into the stored catalog copy; gives the view definitions found and the changes made, by ordered step."""
    files = store_for_run(read_sql_folder(spark, root_dir), "definition-files")
    definitions = store_for_run(build_view_definitions(files), "view-definitions")
    lineage = store_for_run(build_view_lineage(definitions, project), "view-lineage")
    catalog = copy.read()
    changes = store_for_run(build_view_sync_change_set(
        build_managed_datasets(files), definitions, lineage, *(catalog[name] for name in CATALOG_TABLES), project), "catalog-changes")
    copy.commit(apply_change_set(changes, catalog, project))
    return definitions, changes


def deployed_catalog(catalog: dict[str, DataFrame], definitions: DataFrame, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Every object of the project with the text of its definition and the number of datasets that it may read.

    A dataset without objects has one row with no object. Only views have a text, and only if a definition of their name exists.
    """
    objects = catalog["catalog_objects"].where(F.col("project") == project).select("dataset", "object_name", "object_type").distinct()
    datasets = catalog["catalog_datasets"].where(F.col("project") == project).select("dataset").distinct()
    idle = datasets.join(objects, "dataset", "left_anti").select(
        "dataset", F.lit(None).cast("string").alias("object_name"), F.lit(None).cast("string").alias("object_type"))
    texts = definitions.select("dataset", F.col("view_name").alias("object_name"), F.lit("VIEW").alias("object_type"), "sql_text")
    grants = catalog["dataset_access"].where((F.col("entity_type") == "view") & (F.col("view_project") == project)).select(
        F.col("view_dataset").alias("dataset"), F.col("view_name").alias("object_name"), F.struct("project", "dataset").alias("readable")).distinct().groupBy(
        "dataset", "object_name").agg(F.count("*").alias("n_grants"))
    return objects.join(texts, ["dataset", "object_name", "object_type"], "left").unionByName(idle, allowMissingColumns=True).join(
        grants, ["dataset", "object_name"], "left").select(
        "dataset", "object_name", "object_type", "sql_text", F.coalesce("n_grants", F.lit(0)).cast("long").alias("n_grants"))
