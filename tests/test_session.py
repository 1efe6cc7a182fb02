"""Session helpers."""

from __future__ import annotations

from fleetwise.session import MiB, scale_settings, shared_folder


def test_scale_settings_size_partitions_by_bytes():
    conf = scale_settings(100 * 1024 * 1024 * MiB)  # 100 TiB at the widest shuffle
    assert conf["spark.sql.shuffle.partitions"] == str(100 * 1024 * 4)
    assert int(conf["spark.sql.files.maxPartitionBytes"]) == 256 * MiB
    assert scale_settings(1)["spark.sql.shuffle.partitions"] == "1"


def test_shared_folder_comes_from_the_session(spark):
    assert shared_folder(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir")


def test_registered_tables_answer_sql(spark):
    import os

    from fleetwise.sources.tables import register_tables

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert "vehicle_snapshots" in register_tables(spark, base)
    n = spark.sql("SELECT COUNT(*) FROM vehicle_snapshots WHERE name IS NOT NULL").first()[0]
    assert n > 0
