"""A folder of tables that are replaced by writing whole new versions.

Plain parquet has no MERGE and no atomic overwrite, and overwriting a path that
the same plan still reads destroys the data. So every write goes to a fresh
version folder `<root>/<table>/v<NNNNNNNN>_<attempt>`. Spark's commit protocol
writes the `_SUCCESS` marker only after all files are in place, and readers
always take the highest committed version. Publishing a version is therefore the
single step that switches readers over, and a failed or interrupted write is
simply never seen. Nothing is ever deleted: each write attempt has its own
folder, so a retry never has to clear the remains of an interrupted one.

The store goes through the Hadoop FileSystem of the session, so the same code
works on a local disk, HDFS or an object store. It assumes one writer per table
at a time (one load job, or one streaming query); concurrent writers would
need a table format with its own commit protocol.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})_([0-9a-f]{12})$")


class TableStore:
    """Versioned tables under one root folder.

    `initial` maps a table name to a path holding its first contents (for
    example a table left by an earlier system); it is read until this store has
    published a version of its own.
    """

    def __init__(self, spark: SparkSession, root: str, initial: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = dict(initial or {})
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed(self, name: str) -> dict[int, str]:
        """Committed version number -> folder name."""
        path = self._Path(self._table_dir(name))
        if not self._fs.exists(path):
            return {}
        found: dict[int, str] = {}
        for status in self._fs.listStatus(path):
            folder = status.getPath().getName()
            match = _VERSION.match(folder)
            if match and self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                number = int(match.group(1))
                found[number] = min(found.get(number, folder), folder)
        return found

    def versions(self, name: str) -> list[int]:
        """Committed version numbers of a table, oldest first."""
        return sorted(self._committed(name))

    def current_version(self, name: str) -> int | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def version_paths(self, name: str, after: int | None = None) -> dict[int, str]:
        """Committed version number -> folder, for versions newer than `after`."""
        return {
            number: f"{self._table_dir(name)}/{folder}"
            for number, folder in sorted(self._committed(name).items())
            if after is None or number > after
        }

    def current_path(self, name: str) -> str | None:
        committed = self._committed(name)
        if not committed:
            return self.initial.get(name)
        return f"{self._table_dir(name)}/{committed[max(committed)]}"

    def read(self, name: str, schema) -> DataFrame | None:
        """The current version of a table, or None when it has none yet."""
        path = self.current_path(name)
        if path is None:
            return None
        return self.spark.read.schema(schema).parquet(path)

    def partition_folders(self, path: str) -> set[str]:
        """Names of the partition folders (`column=value`) directly under a written folder."""
        names = (status.getPath().getName() for status in self._fs.listStatus(self._Path(path)))
        return {name for name in names if "=" in name}

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a batch once and read it back, so that what uses it survives lost executors."""
        self.publish(name, df)
        return self.read(name, df.schema)

    def _exists(self, path: str) -> bool:
        where = self._Path(path)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(where)

    def size(self, paths: list[str]) -> int:
        """Bytes of files or folders, a measure for how much work a rewrite is."""
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return sum(p.getFileSystem(conf).getContentSummary(p).getLength() for p in map(self._Path, paths))

    def create_if_absent(self, name: str, schema) -> bool:
        """Publish an empty version of a table that has none yet; True if one was made."""
        first = self.initial.get(name)
        if self.versions(name) or first and self._exists(first):
            return False
        self.publish(name, self.spark.createDataFrame([], schema))
        return True

    def publish(self, name: str, df: DataFrame, version: int | None = None) -> int:
        """Write `df` as a new committed version and return its number.

        With an explicit `version` that is already committed, nothing is
        written: a retried step publishes the same version only once.
        """
        committed = self.versions(name)
        if version is None:
            version = (committed[-1] + 1) if committed else 1
        elif version in committed:
            return version
        elif committed and version < committed[-1]:
            raise ValueError(f"version {version} of {name} is older than committed {committed[-1]}")
        attempt = uuid.uuid4().hex[:12]
        df.write.mode("errorifexists").parquet(f"{self._table_dir(name)}/v{version:08d}_{attempt}")
        return version
