"""Writing intermediate tables to the shared folder to cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.session import delete_at_exit, new_table_path, shared_folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it without its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def write_keyed_table(spark: SparkSession, df: DataFrame, name: str, keys: list[str],
                      clustered: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table clustered by its key and read it back.

    Rows are hash-distributed on the first key column and sorted by the full
    key inside each file, so later reads by key range skip row groups. Pass
    ``clustered=True`` when ``df`` already comes hash-partitioned on the first
    key (for example out of a window partitioned by it) to skip the shuffle. The
    table sits in the cluster's shared folder, which makes later stages
    independent of the lineage that produced it: a lost executor re-reads the
    table instead of recomputing the inputs. It is deleted when the application ends.
    """
    path = new_table_path(spark, name)
    delete_at_exit(spark, path)
    if not clustered:
        df = df.repartition(F.col(keys[0]))
    df.sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread_by(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Hash rows on ``keys`` into ``partitions``; with None it is left to Spark how the next step distributes them."""
    return df if partitions is None else df.repartition(partitions, *keys)


def with_partition_bucket(df: DataFrame, partition_col: str, keys: list[str], bucket: str,
                          expected_partitions: int = 32) -> DataFrame:
    """Hash rows on (partition column, bucket of ``keys``) before a partitioned write.

    Unlike range partitioning this needs no sampling pass over ``df``. Each
    table partition is spread over enough buckets that ``expected_partitions``
    of them fill the session's shuffle parallelism, so one large partition is
    still written by many tasks while a small run writes about one file each.
    The bucket stays as a column that later steps can join or group by.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(1, n // max(1, expected_partitions))
    return df.withColumn(bucket, F.pmod(F.xxhash64(*keys), F.lit(buckets))).repartition(n, partition_col, bucket)
