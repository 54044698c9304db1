"""Reading raw feed tables from a folder of Parquet tables.

A source folder holds one table per feed, either as ``<name>.parquet`` (a
file or a folder) or as a plain ``<name>`` folder as the landing job writes
them. Reads are lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence probe through the Hadoop file system of ``path`` (local or remote)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_table_or_empty(spark: SparkSession, path: str, schema) -> tuple[DataFrame, bool]:
    """Read a Parquet table; a missing one reads as empty with ``schema``.

    Only absence is forgiven: a table that exists but cannot be read raises.
    Returns the frame and whether the table exists.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema), False
    try:
        return spark.read.parquet(path), True
    except AnalysisException as exc:
        raise RuntimeError(f"table at {path} exists but cannot be read") from exc


@dataclass
class Feeds:
    """Lazy accessor for the raw feed tables in one source folder."""

    spark: SparkSession
    source_dir: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.source_dir, name)
        return self._cache[name]
