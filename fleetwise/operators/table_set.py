"""Several stored tables that change together."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class TableSet:
    """Tables below one folder, replaced by a single commit.

    A commit first writes every table to a folder of its own and then a short list of these folders. Readers follow the last complete
    list, so they see all tables as they were before or all as they are after, and a run that stops in between changes nothing. Earlier
    versions stay readable by number.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def _commits(self) -> list[tuple[int, bool]]:
        """The number of each commit, and whether it is complete."""
        new_path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        parent = new_path(os.path.join(self._path, "commits"))
        files = parent.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(parent):
            return []
        return sorted((int(s.getPath().getName()), files.exists(new_path(s.getPath(), "_SUCCESS"))) for s in files.listStatus(parent))

    def version(self) -> int | None:
        """The number of the last commit; none if there isn't any."""
        return max((number for number, complete in self._commits() if complete), default=None)

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """The tables by name, as of the last commit or an earlier one."""
        version = self.version() if version is None else version
        if version is None:
            return {}
        listed = self._spark.read.parquet(os.path.join(self._path, "commits", str(version))).collect()
        return {row.name: self._spark.read.schema(row.columns).parquet(os.path.join(self._path, row.folder)) for row in listed}

    def commit(self, tables: dict[str, DataFrame]) -> int:
        """Store the given tables as the next version; tables not given stay as they are."""
        run, numbers = uuid.uuid4().hex, [number for number, _ in self._commits()]
        current = self.version()
        kept = [] if current is None else self._spark.read.parquet(os.path.join(self._path, "commits", str(current))).collect()
        listed = [tuple(row) for row in kept if row.name not in tables]
        for name, table in tables.items():
            folder = os.path.join("tables", f"{name}-{run}")
            table.write.mode("errorifexists").parquet(os.path.join(self._path, folder))
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in table.schema)
            listed.append((name, folder, columns))
        number = max(numbers, default=0) + 1
        self._spark.createDataFrame(listed, "name string, folder string, columns string").coalesce(1).write.mode("errorifexists").parquet(
            os.path.join(self._path, "commits", str(number)))
        return number
