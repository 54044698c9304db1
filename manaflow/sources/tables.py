"""Stored tables: versioned published tables, partitioned snapshot tables.

No transactional table format is assumed, so two layouts give the needed
guarantees with plain Parquet:

* A **published table** is a folder of versions ``v000001``, ``v000002``...
  Spark's commit protocol writes ``_SUCCESS`` only once a version is
  complete, and readers use the newest complete version. Replacing a table
  therefore never deletes before the new rows are ready, a failed write
  leaves the old rows, and a job can publish a table it also reads.
* A **snapshot table** is partitioned by ``_partition_date`` and ``_load_id``
  and written with dynamic partition overwrite: writing a load replaces only
  that load's partition, so repeating or resuming a load lands no row twice
  and never rewrites another load.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.functions.text import ntz_literal
from manaflow.sources.raw import path_exists

_VERSION = re.compile(r"^v(\d{6})$")

# Folders this process created in the current run; only these may be deleted.
_CREATED: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def mark_created(path: str) -> None:
    _CREATED.add(path.rstrip("/"))


def delete_created(spark: SparkSession, path: str) -> None:
    """Delete a folder, allowed only for folders created by this process in this run."""
    root = path.rstrip("/")
    if not any(root == c or root.startswith(c + "/") for c in _CREATED):
        raise PermissionError(f"refusing to delete {path}: not created by this run")
    fs, jpath = _fs(spark, root)
    fs.delete(jpath, True)


def write_partitioned(df: DataFrame, path: str, *cols: str) -> DataFrame:
    """Write ``df`` as a new Parquet table partitioned by ``cols`` and read it back."""
    df.write.mode("errorifexists").partitionBy(*cols).parquet(path)
    mark_created(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- published tables

class VersionedTable:
    """A published table stored as complete, immutable versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path):
            m = _VERSION.match(name)
            if m and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def exists(self) -> bool:
        return bool(self.versions())

    def current_path(self) -> str:
        v = self.versions()
        if not v:
            raise FileNotFoundError(f"no table at {self.path}")
        return f"{self.path}/v{v[-1]:06d}"

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path())

    def schema(self) -> T.StructType:
        return self.read().schema

    def count(self) -> int:
        return self.read().count()

    def write_version(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version; it becomes current once committed."""
        existing = [int(_VERSION.match(n).group(1)) for n in list_dirs(self.spark, self.path) if _VERSION.match(n)]
        nxt = (max(existing) + 1) if existing else 1
        target = f"{self.path}/v{nxt:06d}"
        df.write.mode("errorifexists").parquet(target)
        mark_created(target)
        return self.read()


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Recreate the table with ``df``'s schema and rows, whatever it held before."""
    return VersionedTable(spark, path).write_version(df)


def reload_table(spark: SparkSession, df: DataFrame, path: str) -> tuple[DataFrame, bool, bool]:
    """Replace all rows while keeping an existing table's definition.

    Columns are matched by name to the target's order and types; a target
    column the input lacks becomes NULL; an input column the target lacks
    is an error raised before anything is written. An absent target is
    created from the input. Returns (table, created, definition_kept).
    """
    table = VersionedTable(spark, path)
    if not table.exists():
        out = table.write_version(df)
        return out, True, True
    target = table.schema()
    extra = [c for c in df.columns if c not in target.fieldNames()]
    if extra:
        raise ValueError(f"input columns not in the target table: {extra}")
    aligned = df.select(
        *[
            (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    out = table.write_version(aligned)
    kept = [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in target.fields]
    return out, False, kept


def create_if_absent(spark: SparkSession, df: DataFrame, path: str) -> tuple[DataFrame, bool]:
    """Create the table from ``df`` only if it does not exist; errors raise."""
    table = VersionedTable(spark, path)
    if table.exists():
        return table.read(), False
    return table.write_version(df), True


# ---------------------------------------------------------------- snapshot tables

LOAD_ID = "_load_id"
LOAD_ID_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"


def load_id(c) -> "F.Column":
    """Partition value naming one load: its stamp as compact text."""
    return F.date_format(c, LOAD_ID_FORMAT)


def land_loads(df: DataFrame, path: str) -> None:
    """Write the loads in ``df`` into a snapshot table, replacing only their own partitions."""
    (
        df.withColumn(LOAD_ID, load_id(F.col("_loaded_at")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_partition_date", LOAD_ID)
        .parquet(path)
    )
    mark_created(path)


def read_snapshots(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All landed loads of a snapshot table, schemas merged across loads.

    A table without any load is empty if its ``schema`` is given, else an error.
    """
    if schema is not None and not landed_loads(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.option("mergeSchema", "true").parquet(path).drop(LOAD_ID)


def landed_loads(spark: SparkSession, path: str) -> set[str]:
    """Load ids already landed in a snapshot table (from its partition folders)."""
    out = set()
    for date_dir in list_dirs(spark, path):
        if date_dir.startswith("_partition_date="):
            for d in list_dirs(spark, f"{path}/{date_dir}"):
                if d.startswith(f"{LOAD_ID}="):
                    out.add(d.split("=", 1)[1])
    return out


def drop_partitions_before(spark: SparkSession, path: str, cutoff) -> list[str]:
    """Delete whole ``_partition_date`` partitions older than ``cutoff``.

    Allowed only on snapshot tables this run created (see :func:`delete_created`);
    newer partitions are not touched.
    """
    dropped = []
    for name in list_dirs(spark, path):
        if name.startswith("_partition_date="):
            day = name.split("=", 1)[1]
            if day < cutoff.isoformat():
                delete_created(spark, f"{path}/{name}")
                dropped.append(day)
    return dropped


# ---------------------------------------------------------------- current-state merge

def merge_loads_in_arrival_order(spark: SparkSession, printings: DataFrame, target: str) -> DataFrame:
    """Merge each primary load, in arrival order, into a stored current-state table.

    Every merged state is written as a new version and the load it applied
    is recorded next to it, so a restart resumes after the last recorded
    load; re-applying a load, or applying an old one late, changes nothing.
    The list of loads (one stamp per load) is the only thing brought to the
    driver.
    """
    from manaflow.plans.history import current_printing_state, merge_current

    arrival = (
        printings.select("_loaded_at").withColumn("_pos", F.monotonically_increasing_id())
        .groupBy("_loaded_at").agg(F.min("_pos").alias("_pos"))
    )
    loads = [r["_loaded_at"] for r in arrival.orderBy("_pos").collect()]
    state_table = VersionedTable(spark, f"{target}/state")
    applied_path = f"{target}/applied"
    applied = set()
    if path_exists(spark, applied_path):
        applied = {r["_loaded_at"] for r in spark.read.parquet(applied_path).collect()}
    rows = current_printing_state(printings)
    for stamp in loads:
        if stamp in applied:
            continue
        batch = rows.filter(F.col("last_seen") == ntz_literal(stamp))
        state = state_table.read() if state_table.exists() else spark.createDataFrame([], batch.schema)
        state_table.write_version(merge_current(state, batch))
        spark.createDataFrame([(stamp,)], "_loaded_at timestamp_ntz").write.mode("append").parquet(applied_path)
        applied.add(stamp)
    return state_table.read()


def append_load(df: DataFrame, path: str) -> DataFrame:
    """Append one load to a snapshot table, new columns allowed.

    Earlier loads' files are never rewritten; reading merges schemas, so a
    column added by a later load reads as NULL on earlier rows.
    """
    land_loads(df, path)
    return read_snapshots(df.sparkSession, path)
