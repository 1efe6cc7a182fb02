"""Session construction and the shared folder used for durable intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs in this package at any scale: adaptive execution
# re-plans joins and coalesces shuffle partitions at run time, skew-join
# handling splits hot keys, and UTC keeps date casts of timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


MiB = 1024 * 1024


def scale_settings(shuffle_bytes: int, target_partition_bytes: int = 256 * MiB,
                   scan_partition_bytes: int = 256 * MiB) -> dict[str, str]:
    """Partition settings for a run that shuffles about ``shuffle_bytes`` at its widest stage.

    The initial shuffle partition count makes each partition about
    ``target_partition_bytes`` (adaptive execution then coalesces small ones and
    splits skewed ones); scans read files in ``scan_partition_bytes`` splits.
    Pass the result as ``extra_conf`` to :func:`build_session`.
    """
    partitions = max(1, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(scan_partition_bytes),
    }


def build_session(
    app_name: str = "fleetwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    On a cluster, leave ``master`` unset and pass ``checkpoint_dir`` pointing at
    shared storage (or configure ``spark.checkpoint.dir`` for the cluster).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a private temporary folder, since a machine-local
    folder is not visible to executors on other hosts.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; configure a shared folder for the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetwise-"))
    return sc.getCheckpointDir()


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location for a table written by one run."""
    root = shared_folder(spark)
    return os.path.join(root, "tables", f"{name}-{uuid.uuid4().hex}")


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have Spark's file system delete a path, made by this run, when the application ends."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)


def keep_after_exit(spark: SparkSession, path: str) -> None:
    """Take back :func:`delete_at_exit` for a path that has proved its worth."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).cancelDeleteOnExit(hadoop_path)


def store_for_run(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps and lost tasks do not recompute it.

    The table is deleted when the application ends.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    delete_at_exit(spark, path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
