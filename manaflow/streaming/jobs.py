"""Structured Streaming jobs over a landing folder of feed files.

Files arriving in ``landing_dir`` are read in arrival order with a declared
schema. Every job runs with ``trigger(availableNow=True)`` against a
checkpoint: it drains what has arrived and stops, and a later run resumes
from the checkpoint, so a job stopped at any point neither loses nor repeats
rows. Results that are upserted by key are kept in versioned tables (see
:mod:`manaflow.sources.tables`); re-applying a replayed micro-batch is
idempotent. ``files_per_trigger`` is how many files a micro-batch takes; set it
to the number of files that arrive together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.operators.dedup import latest_per_key
from manaflow.plans.reports import usd_of
from manaflow.sources.landing import landing_form
from manaflow.sources.tables import VersionedTable


def read_arrivals(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """A stream of the records in ``landing_dir``, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def _drain(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_by_key(table: VersionedTable, batch: DataFrame, keys: Sequence[str], newest: str | None = None) -> None:
    """Merge a micro-batch into a versioned table by key.

    With ``newest``, the row with the greater ``newest`` value wins, so older
    rows never replace newer ones; otherwise batch rows replace stored rows.
    """
    if table.exists():
        stored = table.read()
        if newest is None:
            stored = stored.join(batch.select(*keys), list(keys), "left_anti")
        merged = stored.unionByName(batch)
    else:
        merged = batch
    if newest is not None:
        merged = latest_per_key(merged, list(keys), [F.col(newest).desc()])
    table.write_version(merged)


# ---------------------------------------------------------------- landing

def stream_ingest(
    spark: SparkSession, landing_dir: str, schema: T.StructType, target: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Land every arriving record, flattened, into a table partitioned by load date.

    The file sink commits each micro-batch with the checkpoint, so restarts
    land no row twice; late rows are landed like any other.
    """
    stream = landing_form(read_arrivals(spark, landing_dir, schema, files_per_trigger))
    _drain(
        stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .partitionBy("_partition_date").option("path", target)
    )
    return spark.read.parquet(target)


# ---------------------------------------------------------------- latest prices

def stream_latest_prices(
    spark: SparkSession, landing_dir: str, schema: T.StructType, target: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Keep each printing's newest USD price; an older or equal stamp never replaces it."""
    rows = read_arrivals(spark, landing_dir, schema, files_per_trigger)
    latest = rows.select("id", "_loaded_at", usd_of(rows).alias("usd")).groupBy("id").agg(
        F.max_by(F.struct("_loaded_at", "usd"), F.col("_loaded_at")).alias("v")
    ).select("id", "v._loaded_at", "v.usd")
    table = VersionedTable(spark, target)
    _drain(
        latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _: upsert_by_key(table, df, ["id"], newest="_loaded_at"))
    )
    return table.read()


# ---------------------------------------------------------------- load counts

def stream_load_counts(
    spark: SparkSession, landing_dir: str, schema: T.StructType, target: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Rows and distinct ids per load date as the feed streams in, late rows included.

    Streaming state keeps a running row count per (date, id); each micro-batch
    upserts the changed counts, and the per-date figures are sums over them.
    """
    rows = read_arrivals(spark, landing_dir, schema, files_per_trigger)
    per_key = rows.groupBy("_partition_date", "id").agg(F.count(F.lit(1)).alias("rows"))
    table = VersionedTable(spark, target)
    _drain(
        per_key.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _: upsert_by_key(table, df, ["_partition_date", "id"]))
    )
    return load_counts(table.read())


def load_counts(per_key: DataFrame) -> DataFrame:
    return per_key.groupBy("_partition_date").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("combos")
    )


# ---------------------------------------------------------------- popularity

def two_newest_loads(rows: DataFrame) -> DataFrame:
    """Each id's newest load and the one before it (by stamp), with their popularity."""
    by_stamp = Window.partitionBy("id").orderBy(F.col("_loaded_at").desc())
    paired = rows.dropDuplicates(["id", "_loaded_at"]).select(
        "id", "_loaded_at", "popularity",
        F.lead("_loaded_at").over(by_stamp).alias("prev_loaded_at"), F.lead("popularity").over(by_stamp).alias("prev_popularity"),
        F.row_number().over(by_stamp).alias("_rank"),
    )
    return paired.filter("_rank = 1").drop("_rank")


def merge_popularity(table: VersionedTable, batch: DataFrame) -> None:
    """Merge arriving (id, _loaded_at, popularity) rows into the two newest loads kept per id.

    A row older than both, or a copy of a kept load, changes nothing, so
    neither the order in which loads arrive nor a replayed batch matters.
    """
    if table.exists():
        kept = table.read()
        previous = kept.filter("prev_loaded_at is not null").select("id", "prev_loaded_at", "prev_popularity")
        batch = kept.select("id", "_loaded_at", "popularity").union(previous).union(batch)
    table.write_version(two_newest_loads(batch))


def stream_combo_popularity(
    spark: SparkSession, landing_dir: str, schema: T.StructType, target: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Each combo's popularity at its newest load and the change from its previous load."""
    rows = read_arrivals(spark, landing_dir, schema, files_per_trigger).select("id", "_loaded_at", F.col("popularity").cast("long").alias("popularity"))
    table = VersionedTable(spark, target)
    _drain(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, _: merge_popularity(table, df)))
    delta = (F.col("popularity") - F.col("prev_popularity")).alias("delta")
    return table.read().select("id", "_loaded_at", "popularity", "prev_popularity", delta)
