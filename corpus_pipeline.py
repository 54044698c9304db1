"""From raw documents to a token file: the corpus operators applied one after the other.

Each stage takes (spark, docs, source_dir) and returns a DataFrame. Its
result is stored as Parquet and read back as the next stage's ``docs``. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.llm import jobs
from manaflow.llm.decontaminate import benchmark_overlap
from manaflow.llm.language import readable_texts, train_languages
from manaflow.llm.mixing import mix_sources, repeat_documents
from manaflow.llm.near import near_duplicates
from manaflow.llm.token_files import read_token_file, write_token_file
from manaflow.session import work_dir


def with_row_ids(docs: DataFrame) -> DataFrame:
    """(row_id, doc_id, text, doc): the whole row as ``doc``, with an id shared only by equal rows.

    ``doc_id`` may be null or stand for several texts, and further columns may have any name and type.
    """
    whole = {f.name: F.col("`" + f.name.replace("`", "``") + "`") for f in docs.schema.fields}
    # Maps have no hash; their JSON form has.
    hashed = [F.to_json(F.struct(whole[f.name])) if "map<" in f.dataType.simpleString() else whole[f.name] for f in docs.schema.fields]
    return docs.select(F.xxhash64(*hashed).alias("row_id"), "doc_id", "text", F.struct(*whole.values()).alias("doc"))


def texts_by_row(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row_id").alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language of the corpus predicts better than plain bytes."""
    model = train_languages(docs.select("doc_id", "text", "lang"))
    rows = with_row_ids(docs)
    known = readable_texts(texts_by_row(rows), model).filter("readable").select(F.col("doc_id").alias("row_id"))
    return rows.join(known, "row_id", "left_semi").select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies, linked from 80 percent similarity on."""
    rows = with_row_ids(docs)
    groups = near_duplicates(texts_by_row(rows), percent=80).select(F.col("doc_id").alias("row_id"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id")
    first = rows.select("row_id", "doc_id").join(groups, "row_id").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row_id"), "row_id", "left_semi").dropDuplicates(["row_id"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = with_row_ids(docs)
    found = benchmark_overlap(texts_by_row(rows), jobs.read(spark, source_dir, "benchmark"))
    leaks = found.filter("n_hit > 0").select(F.col("doc_id").alias("row_id"))
    return rows.join(leaks, "row_id", "left_anti").select("doc.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or thin documents until the sources have their target shares."""
    rows = with_row_ids(docs)
    copies = mix_sources(rows, jobs.SOURCE_WEIGHTS, id_col="row_id", source_col="doc.source")
    return repeat_documents(rows, copies, id_col="row_id").select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the token file and return where each document lies in it."""
    path = work_dir(spark, "tokens")
    write_token_file(docs, jobs.tokenizer_content(), path)
    return read_token_file(spark, path)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_by_source),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a source folder."""
    docs = jobs.read(spark, source_dir, "documents")
    root = work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
