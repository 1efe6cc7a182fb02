"""Declared schemas for every input table and the readers that apply them.

Reading with a declared schema avoids schema inference at scale, keeps types
stable across files, and lets Parquet prune columns and push filters down.
Each table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B, T, I = StringType(), LongType(), DateType(), BooleanType(), TimestampNTZType(), IntegerType()

VEHICLE_SNAPSHOTS = _schema(
    ("id", L), ("date", D), ("name", S), ("group_id", L), ("group_name", S),
    ("original_location", S), ("contact_id", L), ("contact_full_name", S), ("type_name", S),
    ("make", S), ("model", S), ("vehicle_status_name", S), ("vin", S),
    ("supplier_serial_number", S), ("iot_device_type", S), ("iot_serial_number", S),
    ("historically_current", B), ("archived_at", T), ("vehicle_created_at", T),
    ("vehicle_assignment_created_at", T), ("vehicle_assignment_started_at", T),
    ("vehicle_assignment_ended_at", T), ("vehicle_assignment_id", L), ("assembly_date", D),
    ("write_off_date", D), ("write_off_type", S), ("meter_unit", S), ("loaded_at", T),
)

VEHICLE_ASSIGNMENTS = _schema(
    ("assignment_id", L), ("vehicle_id", L), ("contact_id", L), ("created_at", T),
    ("started_at", T), ("ended_at", T), ("current", B), ("updated_at", T),
)

DAY_CALENDAR = _schema(("my_date", D), ("year", I), ("month", I), ("weekday", I), ("is_weekend", B))

DEPOT_LOCATIONS = _schema(
    ("group_id", L), ("group_ancestry", S), ("site_owner", S), ("site", S), ("city", S),
    ("city_short", S), ("state", S), ("state_short", S), ("supply_region", S),
    ("supply_region_short", S), ("is_launched", B), ("country", S), ("country_short", S),
    ("region", S), ("region_short", S), ("mega_region", S), ("mega_region_short", S),
    ("maintenance_type", S), ("timezone", S),
)

CUSTOMER_SEGMENTS = _schema(("customer", S), ("country", S), ("segment", S))

RULE_VALUES = _schema(("list_name", S), ("value", S))

REPO_FILES = _schema(("path", S), ("content", S), ("size_bytes", L), ("modified_at", T))

CATALOG_OBJECTS = _schema(
    ("project", S), ("dataset", S), ("object_name", S), ("object_type", S),
    ("created_at", T), ("modified_at", T),
)

CATALOG_DATASETS = _schema(("project", S), ("dataset", S), ("location", S), ("created_at", T))

DATASET_ACCESS = _schema(
    ("project", S), ("dataset", S), ("role", S), ("entity_type", S), ("entity_id", S),
    ("view_project", S), ("view_dataset", S), ("view_name", S),
)

SCHEMAS: dict[str, StructType] = {
    "vehicle_snapshots": VEHICLE_SNAPSHOTS,
    "vehicle_assignments": VEHICLE_ASSIGNMENTS,
    "day_calendar": DAY_CALENDAR,
    "depot_locations": DEPOT_LOCATIONS,
    "customer_segments": CUSTOMER_SEGMENTS,
    "rule_values": RULE_VALUES,
    "repo_files": REPO_FILES,
    "catalog_objects": CATALOG_OBJECTS,
    "catalog_datasets": CATALOG_DATASETS,
    "dataset_access": DATASET_ACCESS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch-read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    A table may be one Parquet file or a folder of them; the stream watches
    ``base_dir`` for files named like the table, so new files that arrive
    there (for example ``<name>.parquet`` folders of daily drops) are picked up.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if file_system.exists(hadoop_path) and file_system.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def register_tables(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the tables of ``base_dir`` as temporary views named after them, for SQL users."""
    registered = []
    for name in names or list(SCHEMAS):
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
