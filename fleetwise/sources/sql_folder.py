"""Listing a folder of SQL view definitions as a table.

The listing has the same shape as the ``repo_files`` table -- ``path`` (under
``sql/``), ``content``, ``size_bytes`` and ``modified_at`` -- so the definition
jobs run unchanged on a checked-out folder. Spark's own file sources pass over
empty folders and names that begin with ``_`` or ``.``, which are datasets and
views like any other here. So tasks list the folders and read the files
themselves, through the file system that the path's scheme names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

ROOT = "sql/"
_LISTED = "path string, size_bytes long, modified_at timestamp, is_folder boolean"
_FILES = "path string, content string, size_bytes long, modified_at timestamp"


def _open(root_dir: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", root_dir).rstrip("/") or "/")


def _listed(root_dir: str):
    """Every folder and file at and below the given entries of the root folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(root_dir)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found = [files.get_file_info(f"{root}/{name}")]
                if found[0].type == fs.FileType.Directory:
                    found += files.get_file_info(fs.FileSelector(found[0].path, recursive=True))
                folders = [info.type == fs.FileType.Directory for info in found]
                yield pa.record_batch([
                    pa.array([info.path[len(root.rstrip("/")) + 1:].rstrip("/") for info in found]),
                    pa.array([0 if folder else info.size for info, folder in zip(found, folders)], pa.int64()),
                    pa.array([info.mtime for info in found], pa.timestamp("us", "UTC")), pa.array(folders)],
                    ["path", "size_bytes", "modified_at", "is_folder"])
    return run


def _read(root_dir: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(root_dir)
        for batch in batches:
            for row in batch.to_pylist():
                content = b""
                if not row["is_folder"]:
                    with files.open_input_stream(f"{root}/{row['path']}", compression=None) as stream:
                        content = stream.read()
                yield pa.record_batch([
                    pa.array([ROOT + row["path"] + "/" * row["is_folder"]]), pa.array([content.decode("utf-8", "replace")]),
                    pa.array([row["size_bytes"]], pa.int64()), pa.array([row["modified_at"]], pa.timestamp("us", "UTC"))],
                    ["path", "content", "size_bytes", "modified_at"])
    return run


def read_sql_folder(spark: SparkSession, root_dir: str) -> DataFrame:
    """Everything below ``root_dir`` as paths rooted at ``sql/``: files with their texts, and folders, whose paths end in ``/``.

    Only the names directly below the root pass through the driver. Tasks list one such folder each, then share all files evenly.
    Bytes that aren't UTF-8 become replacement characters.
    """
    files, root = _open(root_dir)
    names = [(info.base_name,) for info in files.get_file_info(fs.FileSelector(root))]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = spark.createDataFrame(names, "name string").repartition(n, "name").mapInArrow(_listed(root_dir), _LISTED)
    read = listed.repartition(n, "path").mapInArrow(_read(root_dir), _FILES)
    return read.selectExpr("path", "content", "size_bytes", "CAST(modified_at AS timestamp_ntz) AS modified_at")
