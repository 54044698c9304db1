"""Ingestion, landing, publishing and layer jobs.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds the raw
feed tables as delivered, and writes under a fresh folder of the shared
checkpoint location unless a ``root`` is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.operators.dedup import latest_per_key
from manaflow.operators.graph import chain_lengths
from manaflow.operators.materialize import materialize
from manaflow.plans import intermediate as I
from manaflow.plans.layers import (
    LAYERS,
    Warehouse,
    build_intermediate_layer,
    build_mart_layer,
    build_staging_layer,
)
from manaflow.plans.staging import stage_primary_cards, template_records
from manaflow.schemas import PRINTING_SCHEMA, RAW_FEEDS, RAW_TABLE_SCHEMAS, SNAPSHOT_FEEDS, STAMP_FIELDS, TEMPLATE_RECORD
from manaflow.session import work_dir
from manaflow.sources.landing import (
    assign_to_fetch,
    choose_bulk_files,
    conform,
    landing_form,
)
from manaflow.sources.raw import Feeds, path_exists, read_table_or_empty, table_path
from manaflow.sources.tables import (
    LOAD_ID,
    create_if_absent,
    drop_partitions_before,
    land_loads,
    landed_loads,
    load_id,
    read_snapshots,
    reload_table,
    replace_table,
)
from manaflow.jobs.models import models
from manaflow.operators.sets import retain_days, union_batches

# Feed name -> raw table holding it.
FEEDS = {
    "printings": "printings", "combo_cards": "combo_cards", "variants": "variants",
    "features": "features", "templates": "template_pages",
}


def feed_records(feeds: Feeds, feed: str) -> DataFrame:
    """Records of one feed as delivered: template records come out of their pages.

    A page delivered twice within one load (same stamp and URL) is read once;
    empty pages add nothing. Every other feed is one record per row.
    """
    if feed == "templates":
        pages = feeds.template_pages.dropDuplicates(["_loaded_at", "page_url"])
        return template_records(pages)
    return feeds.table(FEEDS[feed])


def land_feed(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Land every load of ``records`` not yet in the table at ``path``.

    Loads already landed are skipped; a load interrupted half-way is
    rewritten whole (its partition is replaced), never duplicated.
    """
    done = sorted(landed_loads(spark, path))
    todo = records.filter(~load_id(F.col("_loaded_at")).isin(done)) if done else records
    land_loads(landing_form(todo), path)


def land_raw_feeds(spark: SparkSession, source_dir: str, raw_root: str) -> dict[str, str]:
    """Land the five feeds as snapshot tables under ``raw_root``; returns feed -> path."""
    feeds = Feeds(spark, source_dir)
    paths = {}
    for feed in FEEDS:
        path = f"{raw_root}/{feed}"
        land_feed(spark, feed_records(feeds, feed), path)
        paths[feed] = path
    return paths


def _rows_per_date(spark: SparkSession, paths: dict[str, str], key: str = "feed") -> DataFrame:
    parts = [
        read_snapshots(spark, path).groupBy("_partition_date").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias(key), "_partition_date", "rows")
        for name, path in paths.items()
    ]
    return union_batches(parts)


def load_raw_feeds(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land all five feeds and report the rows landed per feed and load date."""
    root = root or work_dir(spark, "raw")
    return _rows_per_date(spark, land_raw_feeds(spark, source_dir, root))


def read_back_raw_tables(
    spark: SparkSession, source_dir: str, names=(*RAW_FEEDS, "missing_feed"),
) -> DataFrame:
    """Existence and full row count of each named raw table; missing tables read as empty."""
    stamps = T.StructType(STAMP_FIELDS)
    rows = []
    for name in names:
        df, present = read_table_or_empty(spark, table_path(source_dir, name), RAW_TABLE_SCHEMAS.get(name, stamps))
        rows.append((name, present, df.count()))
    return spark.createDataFrame(rows, "table string, present boolean, rows bigint")


def apply_retention(
    spark: SparkSession, source_dir: str, as_of: str = "2026-12-21", days: int = 30, root: str | None = None
) -> DataFrame:
    """Land the snapshot feeds, drop partitions older than the window, report what remains."""
    root = root or work_dir(spark, "retention")
    feeds = Feeds(spark, source_dir)
    cutoff = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    kept = {}
    for name in SNAPSHOT_FEEDS:
        path = f"{root}/{name}"
        land_feed(spark, feeds.table(name), path)
        drop_partitions_before(spark, path, cutoff)
        landed = read_snapshots(spark, path, landing_form(feeds.table(name)).schema)
        kept[name] = retain_days(landed, dt.date.fromisoformat(as_of), days)
    return union_batches(
        df.groupBy("_partition_date").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("feed"), "_partition_date", "rows")
        for name, df in kept.items()
    )


def ingest_primary_bulk(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land each fetch's chosen bulk card file; report file, status and rows per fetch.

    The manifest's first ``default_cards`` entry is the file of a fetch; a
    fetch without one fails and lands nothing. The printings table stands for
    the files' contents: a load belongs to the latest fetch not after it.
    Records are conformed to the declared schema, flattened and stamped.
    """
    root = root or work_dir(spark, "bulk")
    feeds = Feeds(spark, source_dir)
    chosen = choose_bulk_files(feeds.bulk_manifest)
    printings = feeds.printings
    owner = assign_to_fetch(printings.select("_loaded_at").distinct(), chosen.select("fetched_at"))
    loadable = owner.join(chosen.filter(F.col("download_uri").isNotNull()).select("fetched_at"), "fetched_at")
    records = printings.join(loadable.select("_loaded_at"), "_loaded_at", "left_semi")
    content = conform(records, T.StructType(STAMP_FIELDS + PRINTING_SCHEMA.fields))
    path = f"{root}/printings"
    land_feed(spark, content, path)
    landed = read_snapshots(spark, path).groupBy("_loaded_at").agg(F.count(F.lit(1)).alias("rows"))
    per_fetch = landed.join(owner, "_loaded_at").groupBy("fetched_at").agg(F.sum("rows").alias("rows"))
    return chosen.join(per_fetch, "fetched_at", "left").select(
        "fetched_at", "download_uri",
        F.when(F.col("download_uri").isNull(), F.lit("missing_file")).otherwise(F.lit("loaded")).alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def check_page_chains(pages: DataFrame) -> DataFrame:
    """Per load: whether its pages form one chain ending at a NULL ``next`` and hold ``count`` records."""
    pages = pages.dropDuplicates(["_loaded_at", "page_url"])
    links = pages.select("_loaded_at", "page_url", "next")
    lengths = chain_lengths(links, "_loaded_at", "page_url", "next")
    referenced = links.filter(F.col("next").isNotNull()).select("_loaded_at", F.col("next").alias("page_url"))
    starts = lengths.join(referenced, ["_loaded_at", "page_url"], "left_anti")
    per_start = starts.groupBy("_loaded_at").agg(
        F.count(F.lit(1)).alias("starts"), F.max("length").alias("start_length")
    )
    records = template_records(pages).groupBy("_loaded_at").agg(F.countDistinct("id").alias("records"))
    summary = pages.groupBy("_loaded_at").agg(F.count(F.lit(1)).alias("pages"), F.max("count").alias("count"))
    out = summary.join(per_start, "_loaded_at", "left").join(records, "_loaded_at", "left")
    ok = (
        (F.col("starts") == 1) & (F.col("start_length") == F.col("pages"))
        & (F.coalesce(F.col("records"), F.lit(0)) == F.col("count"))
    )
    return out.select("_loaded_at", "pages", "count", "records", F.coalesce(ok, F.lit(False)).alias("valid"))


def one_record_per_id(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records with each (load, id) once, and those (load, id) whose copies differ with their number of versions.

    Of copies that differ, the first in the order of their columns stays.
    """
    versions = records.dropDuplicates()
    rest = [F.col(f"`{c}`").asc_nulls_last() for c in records.columns if c not in ("_loaded_at", "id")]
    differing = versions.groupBy("_loaded_at", "id").agg(F.count(F.lit(1)).alias("versions")).filter("versions > 1")
    return latest_per_key(versions, ["_loaded_at", "id"], rest), differing


def ingest_paged_templates(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Unpack valid template page loads into one record per load and id, and append them.

    ``<root>/load_checks`` reports every load, and ``<root>/differing_records``
    the ids that came more than once in a load with different content.
    """
    root = root or work_dir(spark, "templates")
    pages = Feeds(spark, source_dir).template_pages
    checks = check_page_chains(pages)
    checks.write.mode("errorifexists").parquet(f"{root}/load_checks")
    valid = spark.read.parquet(f"{root}/load_checks").filter("valid").select("_loaded_at")
    records = template_records(pages.dropDuplicates(["_loaded_at", "page_url"]).join(valid, "_loaded_at", "left_semi"))
    single, differing = one_record_per_id(records)
    differing.write.mode("errorifexists").parquet(f"{root}/differing_records")
    path = f"{root}/templates"
    land_feed(spark, single, path)
    landed = read_snapshots(spark, path, T.StructType(STAMP_FIELDS + TEMPLATE_RECORD.fields))
    return landed.select("_loaded_at", "id", "name", "scryfallquery", "scryfallapi")


def land_in_pages(
    spark: SparkSession, records: DataFrame, path: str, page_size: int = 100, pages_per_batch: int = 50,
    stop_after_batches: int | None = None,
) -> int:
    """Append a feed in batches of about ``pages_per_batch`` pages of ``page_size`` records of one load.

    A record's batch follows from its content, so it is the same in every
    run, however the feed's files are split among tasks. One write lands all
    open batches, each in its own partition (replaced, not added to, if
    written again). They are then recorded in a progress table with their row
    count and checksum, and a restart skips those that still agree. Records
    are landed as they are. Returns the number of batches written in this call.
    """
    progress_path = f"{path}/_progress"
    sizes = records.groupBy("_loaded_at").agg(F.ceil(F.count(F.lit(1)) / (page_size * pages_per_batch)).alias("_batches"))
    batched = (
        records.withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in records.columns])).join(sizes, "_loaded_at")
        .withColumn(LOAD_ID, load_id(F.col("_loaded_at")))
        .withColumn("_batch", F.concat_ws("-", LOAD_ID, F.pmod("_hash", "_batches").cast("string")))
    )
    todo = batched.groupBy("_batch").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("_hash").cast("decimal(20,0)")).alias("checksum")
    ).withColumnRenamed("_batch", "batch")
    if path_exists(spark, progress_path):
        done = spark.read.schema(todo.schema).parquet(progress_path)
        todo = todo.join(done, todo.columns, "left_anti")
    if stop_after_batches is not None:
        todo = todo.orderBy("batch").limit(stop_after_batches)
    todo = materialize(todo)
    written = todo.count()
    if written:
        rows = batched.join(todo.select(F.col("batch").alias("_batch")), "_batch", "left_semi")
        (
            rows.select(*[F.col(f"`{c}`") for c in records.columns], LOAD_ID, "_batch").hint("rebalance", "_batch")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("_partition_date", LOAD_ID, "_batch").parquet(path)
        )
        todo.write.mode("append").parquet(progress_path)
    return written


def ingest_variants_batches(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land the combo variant feed in page batches and report rows landed per load."""
    root = root or work_dir(spark, "variants")
    path = f"{root}/variants"
    land_in_pages(spark, Feeds(spark, source_dir).variants, path)
    landed = spark.read.parquet(path).drop(LOAD_ID, "_batch")
    return landed.groupBy("_loaded_at").agg(F.count(F.lit(1)).alias("rows"))


def dedup_raw_snapshots(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write each raw table without exact repeats and report the copies removed."""
    root = root or work_dir(spark, "dedup")
    feeds = Feeds(spark, source_dir)
    rows = []
    for name in ("printings", "combo_cards", "variants", "features", "template_pages"):
        df = feeds.table(name)
        writer = df.dropDuplicates().write.mode("errorifexists")
        if "_partition_date" in df.columns:
            writer = writer.partitionBy("_partition_date")
        writer.parquet(f"{root}/{name}")
        total = df.count()
        distinct = spark.read.parquet(f"{root}/{name}").count()
        rows.append((name, total, distinct, total - distinct))
    return spark.createDataFrame(rows, "table string, rows bigint, distinct_rows bigint, removed bigint")


# ---------------------------------------------------------------- publishing

def reload_table_keep_definition(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Truncate-and-load the card catalog into its published table."""
    target = f"{root or work_dir(spark, 'publish')}/mart_card_catalog"
    catalog = models(spark, source_dir).mart_card_catalog()
    table, created, kept = reload_table(spark, catalog, target)
    return spark.createDataFrame(
        [("mart_card_catalog", created, table.count(), kept)],
        "target string, created boolean, rows bigint, definition_kept boolean",
    )


def replace_table_new_schema(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace a published table (holding a different schema before) with the card catalog."""
    target = f"{root or work_dir(spark, 'publish')}/mart_card_catalog"
    m = models(spark, source_dir)
    replace_table(spark, m.stg_features(), target)
    table = replace_table(spark, m.mart_card_catalog(), target)
    return spark.createDataFrame(
        [("mart_card_catalog", table.count(), len(table.columns))], "target string, rows bigint, columns int"
    )


def create_table_if_absent(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Create the primary staging table only if absent and report its row count."""
    target = f"{root or work_dir(spark, 'publish')}/stg_primary_cards"
    table, created = create_if_absent(spark, stage_primary_cards(Feeds(spark, source_dir).printings), target)
    return spark.createDataFrame(
        [("stg_primary_cards", created, table.count())], "target string, created boolean, rows bigint"
    )


# ---------------------------------------------------------------- layers

def _raw_frames(feeds: Feeds) -> dict[str, DataFrame]:
    return {feed: feed_records(feeds, feed) if feed == "templates" else feeds.table(table)
            for feed, table in FEEDS.items()}


def _counts_frame(spark: SparkSession, wh: Warehouse, layers, with_layer: bool) -> DataFrame:
    rows = [(layer, name, wh.table(layer, name).count()) for layer in layers for name in LAYERS[layer]]
    df = spark.createDataFrame(rows, "layer string, table string, rows bigint")
    return df if with_layer else df.drop("layer")


def build_staging_layer_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the staging layer from the raw tables; rows per table."""
    wh = Warehouse(spark, root or work_dir(spark, "warehouse"))
    build_staging_layer(wh, _raw_frames(Feeds(spark, source_dir)))
    return _counts_frame(spark, wh, ["staging"], with_layer=False)


def build_intermediate_layer_job(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of=I.DEFAULT_AS_OF
) -> DataFrame:
    """Publish staging, then the intermediate layer; rows per intermediate table."""
    wh = Warehouse(spark, root or work_dir(spark, "warehouse"))
    build_staging_layer(wh, _raw_frames(Feeds(spark, source_dir)))
    build_intermediate_layer(wh, as_of)
    return _counts_frame(spark, wh, ["intermediate"], with_layer=False)


def build_mart_layer_job(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of=I.DEFAULT_AS_OF
) -> DataFrame:
    """Publish staging, intermediate and then the mart layer; rows per mart."""
    wh = Warehouse(spark, root or work_dir(spark, "warehouse"))
    build_staging_layer(wh, _raw_frames(Feeds(spark, source_dir)))
    build_intermediate_layer(wh, as_of)
    build_mart_layer(wh)
    return _counts_frame(spark, wh, ["marts"], with_layer=False)


def refresh_all_layers(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of=I.DEFAULT_AS_OF
) -> DataFrame:
    """Land the feeds, then build staging, intermediate and marts from the landed tables.

    Landing skips loads already landed and every layer table is replaced
    whole, so running it again on the same input changes no table's rows.
    """
    root = root or work_dir(spark, "refresh")
    paths = land_raw_feeds(spark, source_dir, f"{root}/raw")
    raw = {feed: read_snapshots(spark, path) for feed, path in paths.items()}
    wh = Warehouse(spark, f"{root}/warehouse")
    build_staging_layer(wh, raw)
    build_intermediate_layer(wh, as_of)
    build_mart_layer(wh)
    return _counts_frame(spark, wh, ["staging", "intermediate", "marts"], with_layer=True)
