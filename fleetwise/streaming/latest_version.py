"""Latest-version merges of the snapshot and of the assignment change feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.session import new_table_path
from fleetwise.sources.tables import SCHEMAS, stream_table
from fleetwise.streaming.keyed_table import KeyedTable, upsert_stream

ASSIGNMENTS_PER_PARTITION = 100_000


def snapshot_table(spark: SparkSession, root: str) -> KeyedTable:
    """Latest loaded version of each vehicle-day, partitioned by snapshot day."""
    return KeyedTable(spark, os.path.join(root, "table"), SCHEMAS["vehicle_snapshots"],
                      keys=["id", "date"], version="loaded_at", partition_by="date")


def assignment_table(spark: SparkSession, root: str, width: int = ASSIGNMENTS_PER_PARTITION) -> KeyedTable:
    """Latest version of each assignment, partitioned by ranges of the assignment id.

    Changes mostly concern recent assignments, so a batch touches few partitions however long the history.
    """
    bucket = F.floor(F.col("assignment_id") / width)
    return KeyedTable(spark, os.path.join(root, "table"), SCHEMAS["vehicle_assignments"],
                      keys=["assignment_id"], version="updated_at", partition_by="id_range",
                      partition_expr=bucket)


def merge_stream(spark: SparkSession, source_dir: str, name: str, table: KeyedTable, root: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream of table ``name`` from ``source_dir`` into ``table`` until caught up."""
    source = stream_table(spark, source_dir, name, max_files_per_trigger)
    query = upsert_stream(source, table, os.path.join(root, "_checkpoint"))
    query.awaitTermination()
    return table.read()


def snapshot_latest_version(spark: SparkSession, base_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the snapshot as a stream and keep the latest loaded version of each (id, date).

    ``root`` holds the table and the stream checkpoint; running again with the
    same ``root`` resumes from the last committed batch.
    """
    root = root or new_table_path(spark, "snapshot_latest_version")
    return merge_stream(spark, base_dir, "vehicle_snapshots", snapshot_table(spark, root), root,
                        max_files_per_trigger)


def assignment_latest_version(spark: SparkSession, base_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the assignment change feed into one current row per assignment id."""
    root = root or new_table_path(spark, "assignment_latest_version")
    return merge_stream(spark, base_dir, "vehicle_assignments", assignment_table(spark, root), root,
                        max_files_per_trigger)
