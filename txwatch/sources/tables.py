"""Table reads and writes.

Stage tables are Parquet files under a *workspace* folder, known by name in the
catalog.  The workspace is taken from the session's ``spark.checkpoint.dir``,
which on a cluster names shared storage that every executor can reach; only
when it is unset in a local session does the library pick a fresh local
folder.  Files are never changed once written:

* A table that is *refreshed* gets a new folder each time.  Its name is a view,
  and one catalog change moves it from the old folder to the new one, so
  readers always find a complete table.
* A table that *grows* is partitioned.  New rows of a partition are written to a
  folder of their own, which is registered when it is complete.  A partition
  that is written again is switched, not doubled.

Folders that a store wrote and then replaced are removed by the same store, one
replacement later, so that running readers can finish.  Those of earlier runs
are left to the storage's own retention rules.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Partition column of tables that grow batch by batch.
BATCH = "batch"
#: Rows that one task sorts in memory, where a shuffle is dealt by their number.
TASK_ROWS = 250_000


def workspace_dir(spark: SparkSession) -> str:
    """Shared folder for tables, stream checkpoints and lineage cuts.

    Reads ``spark.checkpoint.dir``.  A local session without it gets a fresh
    temporary folder; a cluster session without it is an error, because
    executors could not share a machine-local path.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running txwatch jobs")
        base = tempfile.mkdtemp(prefix="txwatch-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the workspace's checkpoint folder and return a
    DataFrame reading it back, so later jobs do not recompute its plan.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    workspace_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tasks_for(spark: SparkSession, rows: int, task_rows: int = TASK_ROWS) -> int:
    """Tasks to share ``rows`` among, so that none holds many more than ``task_rows``.

    Adaptive execution sizes tasks by compressed bytes.  Rows that compress well
    take far more memory than that once they are sorted, so they are dealt by number.
    """
    return max(spark.sparkContext.defaultParallelism, 1 + rows // task_rows)


def load_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Batch scan of a catalog table by short or qualified name."""
    return spark.read.table(name)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _text(value: str | None) -> str:
    """A SQL string literal."""
    return "'" + (value or "").replace("\\", "\\\\").replace("'", "\\'") + "'"


def file_system(spark: SparkSession, path: str) -> tuple:
    """The storage that holds ``path`` (local, HDFS or an object store) and the path for it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _create_database(spark: SparkSession, name: str) -> None:
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")


def _point_view(spark: SparkSession, name: str, folder: str, comment: str | None) -> None:
    """Make ``name`` show the files of ``folder``, with their schema, in one catalog change."""
    files = f"SELECT * FROM parquet.`{folder}`"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER VIEW {_quote(name)} AS {files}")
        return
    _create_database(spark, name)
    spark.sql(f"CREATE VIEW {_quote(name)} COMMENT {_text(comment)} AS {files}")


def _new_version(df: DataFrame, name: str, location: str, comment: str | None) -> str:
    """Write ``df`` to a new folder under ``location``, then point ``name`` at it; returns the folder."""
    folder = f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    _point_view(df.sparkSession, name, folder, comment)
    return folder


def refresh_table(df: DataFrame, name: str, location: str, comment: str | None = None) -> DataFrame:
    """Materialise ``df`` as table ``name``, replacing its rows and schema, and return a scan of it.

    The input of ``df`` may be the table itself.
    """
    _new_version(df, name, location, comment)
    return df.sparkSession.read.table(name)


def publish_table(df: DataFrame, name: str, location: str, comment: str | None = None) -> DataFrame:
    """Replace a published table's rows and schema, then read it back."""
    return refresh_table(df, name, location, comment)


class TableStore:
    """Names and folders of one set of stage tables.

    ``namespace`` is the catalog database; every table's files go under
    ``<root>/<table>/``.  Use one store per environment (the same store across
    runs, so incremental loads find their checkpoints).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str = "txwatch"):
        self.spark = spark
        self.root = (root or os.path.join(workspace_dir(spark), "tables")).rstrip("/")
        self.namespace = namespace
        self._written: dict[tuple, str] = {}
        self._replaced: dict[tuple, str] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "TableStore":
        """A store in a new folder of the workspace, for one self-contained run."""
        run = f"{label}-{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{workspace_dir(spark)}/{run}", namespace=f"txwatch_{run.replace('-', '_')}")

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/_checkpoints/{stream}"

    def _replace(self, place: tuple, folder: str) -> None:
        """Note that this store wrote ``folder`` for a table or partition.

        The folder that it replaces stays until the next replacement, so that
        readers can finish; the one before that is removed.
        """
        self._remove(self._replaced.pop(place, None))
        if place in self._written:
            self._replaced[place] = self._written[place]
        self._written[place] = folder

    def _remove(self, folder: str | None) -> None:
        if folder:
            files, path = file_system(self.spark, folder)
            files.delete(path, True)

    def remove_replaced(self) -> None:
        """Remove all replaced folders that this store wrote; for when nobody reads them any more."""
        while self._replaced:
            self._remove(self._replaced.popitem()[1])

    def refresh(self, df: DataFrame, table: str, comment: str | None = None) -> DataFrame:
        """Replace a table's rows and schema and return a scan of it."""
        self._replace((table,), _new_version(df, self.name(table), self.location(table), comment))
        return self.read(table)

    def put(self, df: DataFrame, table: str, partition: str, comment: str | None = None) -> set[int]:
        """Replace the partitions of a growing table that ``df`` has rows for; other partitions stay.

        ``partition`` is a column of whole numbers.  A table that does not exist
        is created with the other columns of ``df``.  Returns the numbers of the
        partitions written.
        """
        folder = f"{self.location(table)}/p-{uuid.uuid4().hex}"
        df.write.partitionBy(partition).parquet(folder)
        name = _quote(self.name(table))
        if not self.exists(table):
            _create_database(self.spark, self.name(table))
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != partition)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, `{partition}` BIGINT) USING parquet "
                           f"PARTITIONED BY (`{partition}`) COMMENT {_text(comment)} LOCATION '{self.location(table)}'")
        known = self.partitions(table)
        files, path = file_system(self.spark, folder)
        entries = [status.getPath().getName() for status in files.listStatus(path)]
        written = {int(e.split("=")[1]): f"{folder}/{e}" for e in entries if e.startswith(f"{partition}=")}
        place = lambda value: f"PARTITION (`{partition}`={value})"
        added = [f"{place(value)} LOCATION '{files}'" for value, files in written.items() if value not in known]
        if added:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
        for value in written.keys() & known:
            self.spark.sql(f"ALTER TABLE {name} {place(value)} SET LOCATION '{written[value]}'")
        for value, files in written.items():
            self._replace((table, value), files)
        return set(written)

    def rewrite(self, df: DataFrame, table: str, partition: str, values: set[int]) -> None:
        """Make ``df`` the whole content of the partitions ``values``; those that it has no rows for are dropped."""
        for value in sorted(values - self.put(df, table, partition)):
            self.spark.sql(f"ALTER TABLE {_quote(self.name(table))} DROP IF EXISTS PARTITION (`{partition}`={value})")

    def append(self, df: DataFrame, table: str, comment: str | None = None) -> None:
        """Add rows to a growing table as its next batch."""
        batch = max(self.partitions(table), default=-1) + 1 if self.exists(table) else 0
        self.put(df.withColumn(BATCH, F.lit(batch)), table, BATCH, comment)

    def add_columns(self, table: str, fields: StructType) -> None:
        """Add those of the fields that a growing table lacks; its rows so far have null there."""
        known = set(self.read(table).columns)
        added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields if f.name not in known)
        if added:
            self.spark.sql(f"ALTER TABLE {_quote(self.name(table))} ADD COLUMNS ({added})")

    def partitions(self, table: str) -> set[int]:
        """Numbers of a growing table's partitions."""
        return {int(row[0].split("=")[1]) for row in self.spark.sql(f"SHOW PARTITIONS {_quote(self.name(table))}").collect()}

    def read(self, table: str) -> DataFrame:
        return self.spark.read.table(self.name(table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))
