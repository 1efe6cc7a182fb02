"""A Parquet table with one row per key, upserted micro-batch by micro-batch."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetwise.operators.latest import latest_per_key
from fleetwise.operators.storage import cut_lineage, with_partition_bucket


class KeyedTable:
    """One row per ``keys`` -- the greatest ``version`` seen so far -- stored by partition.

    A merge reads only the partitions the batch touches, combines them with the
    batch, keeps the latest row per key and writes them to a new folder. A small
    manifest, written last, then names the folder that holds each partition. Until
    it is complete readers see the table as it was, so a stop at any point loses
    nothing, and merging the same batch again yields the same table, because
    "latest" is decided by the data alone (ties on the version are broken by the
    other column values). Replaced folders stay until someone removes them.

    The partition column is either a stored column (``partition_by``) or one
    derived from the key (``partition_expr``, e.g. a hash bucket); a derived
    column is stored in the files but not returned by :meth:`read`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], version: str,
                 partition_by: str, partition_expr: Column | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.version = version
        self.partition_by = partition_by
        self.partition_expr = partition_expr
        kind = schema[partition_by].dataType if partition_expr is None else LongType()
        self.manifest_schema = StructType([StructField("batch_folder", StringType()), StructField(partition_by, kind)])
        self.stored_schema = StructType([f for f in schema.fields if f.name != partition_by] + self.manifest_schema.fields)

    def _folders(self, name: str) -> list[str]:
        """The names of the complete folders below the table's folder ``name``."""
        parent = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, name))
        files = parent.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(parent):
            return []
        success = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return sorted(s.getPath().getName() for s in files.listStatus(parent) if files.exists(success(s.getPath(), "_SUCCESS")))

    def _manifest(self) -> tuple[int, DataFrame | None]:
        """The number of the last complete manifest, and the folder of each partition in it."""
        complete = self._folders("manifests")
        if not complete:
            return 0, None
        path = os.path.join(self.path, "manifests", complete[-1])
        return int(complete[-1]), self.spark.read.schema(self.manifest_schema).parquet(path)

    def _stored(self, manifest: DataFrame) -> DataFrame:
        rows = self.spark.read.schema(self.stored_schema).parquet(os.path.join(self.path, "data"))
        listed = (rows["batch_folder"] == manifest["batch_folder"]) & self._same_partition(rows, manifest)
        return rows.join(manifest, listed, "left_semi").drop("batch_folder")

    def _same_partition(self, a: DataFrame, b: DataFrame) -> Column:
        """Rows without a value in the partition column form a partition, too."""
        return a[self.partition_by].eqNullSafe(b[self.partition_by])

    def _latest_by_partition(self, rows: DataFrame) -> DataFrame:
        """The latest row of each key, with the rows of a partition in few tasks.

        Whole rows are moved once: all versions of a key share its partition and bucket, so the
        distribution that suits the write also serves the search for the latest.
        """
        spread = with_partition_bucket(rows, self.partition_by, self.keys, "key_bucket")
        keys = [self.partition_by, "key_bucket", *(k for k in self.keys if k != self.partition_by)]
        return latest_per_key(spread, keys, self.version).drop("key_bucket")

    def merge(self, batch: DataFrame) -> None:
        rows = batch.select(*self.schema.fieldNames())
        if self.partition_expr is not None:
            rows = rows.withColumn(self.partition_by, self.partition_expr)
        touched = cut_lineage(rows.select(self.partition_by).distinct())
        if touched.isEmpty():
            return
        number, manifest = self._manifest()
        if manifest is not None:
            stored = self._stored(manifest)
            current = stored.join(touched, self._same_partition(stored, touched), "left_semi")
            rows = current.select(*rows.columns).unionByName(rows)
        run = uuid.uuid4().hex
        self._latest_by_partition(rows).write.partitionBy(self.partition_by).parquet(
            os.path.join(self.path, "data", f"batch_folder={run}"))
        entries = touched.select(F.lit(run).alias("batch_folder"), self.partition_by)
        if manifest is not None:
            entries = entries.unionByName(manifest.join(touched, self._same_partition(manifest, touched), "left_anti"))
        # An incomplete manifest of this number, left by a stopped run, is replaced.
        entries.write.mode("overwrite").parquet(os.path.join(self.path, "manifests", f"{number + 1:012d}"))

    def read(self) -> DataFrame:
        _, manifest = self._manifest()
        if manifest is None:
            return self.spark.createDataFrame([], self.schema)
        return self._stored(manifest).select(*self.schema.fieldNames())


def upsert_stream(source: DataFrame, table: KeyedTable, checkpoint_location: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that merges every micro-batch of ``source`` into ``table``.

    ``available_now`` processes what is there (in as many batches as the source
    allows) and stops; otherwise the stream runs on ``processing_time``.
    """
    writer = (
        source.writeStream.foreachBatch(lambda df, _batch_id: table.merge(df))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
