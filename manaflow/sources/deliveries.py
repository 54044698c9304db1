"""Reading JSON deliveries: one folder per feed, and in it one folder ``load=<stamp>`` per load.

A bulk file is one array or has a record per line. A paged feed comes as
envelopes (count, next, results), again one in a file or one per line. The
first characters of a file tell which form it has. Files may be compressed if
their names say so (``.gz``). Records are read with a
declared schema, and one that does not fit it is an error, so nothing is
dropped or turned into NULL on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.operators.sets import union_batches
from manaflow.sources.tables import LOAD_ID_FORMAT

LOAD = "load"


def page_schema(record: T.StructType) -> T.StructType:
    """Schema of a page envelope around records."""
    return T.StructType([
        T.StructField("count", T.LongType()), T.StructField("next", T.StringType()), T.StructField("results", T.ArrayType(record)),
    ])


def delivered_files(spark: SparkSession, folder: str) -> list[str]:
    """All files of the loads in ``folder``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/{LOAD}=*/*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    files = [status.getPath() for status in found or [] if status.isFile()]
    return [path.toString() for path in files if path.getName()[0] not in "._"]


def one_value_per_line(spark: SparkSession, path: str) -> bool:
    """True for a file of complete objects on lines of their own, False for an array or an object over several lines."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stream = jpath.getFileSystem(conf).open(jpath)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(jpath)
    if codec is not None:
        stream = codec.createInputStream(stream)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        code = reader.read()
        while code >= 0 and (chr(code).isspace() or code == 0xFEFF):
            code = reader.read()
        # An array may hold the whole feed on one line, so its line is never read here.
        return code < 0 or (chr(code) == "{" and (reader.readLine() or "").rstrip().endswith("}"))
    finally:
        reader.close()


def read_delivery(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The JSON objects of all loads in ``folder``, led by their load stamps."""
    by_form: dict[bool, list[str]] = {}
    for path in delivered_files(spark, folder):
        by_form.setdefault(one_value_per_line(spark, path), []).append(path)
    full = T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])
    read = [
        spark.read.schema(full).option("basePath", folder).option("mode", "FAILFAST").option("multiLine", not lines).json(paths)
        for lines, paths in by_form.items()
    ]
    loaded_at = F.to_timestamp_ntz(F.col(LOAD), F.lit(LOAD_ID_FORMAT))
    return union_batches(read, full).select(
        loaded_at.alias("_loaded_at"), F.to_date(loaded_at).alias("_partition_date"), *schema.fieldNames()
    )


def read_paged_delivery(spark: SparkSession, folder: str, record: T.StructType) -> DataFrame:
    """The records inside the pages of all loads; a page delivered twice in a load is read once."""
    pages = read_delivery(spark, folder, page_schema(record)).withColumn("_content", F.xxhash64("results"))
    once = pages.dropDuplicates(["_loaded_at", "next", "count", "_content"])
    return once.select("_loaded_at", "_partition_date", F.inline("results"))
