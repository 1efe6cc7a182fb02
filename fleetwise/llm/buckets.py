"""Intermediate tables stored by key, so that later joins and groupings on the key move no rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fleetwise.session import delete_at_exit, new_table_path


def bucketed_for_run(df: DataFrame, name: str, key: str) -> DataFrame:
    """Store ``df`` in the shared folder, in as many buckets of ``key`` as a shuffle has partitions, and read it back.

    Each file is sorted by the key. The table is deleted when the application ends.
    """
    spark = df.sparkSession
    path, table = new_table_path(spark, name), f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    delete_at_exit(spark, path)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    stored = spark.table(table)
    # Only the name goes: Spark keeps the files of a table at a path of its own.
    spark.sql(f"DROP TABLE {table}")
    return stored
