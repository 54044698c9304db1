"""Token files: the ids of all documents, packed in blocks, in document order.

A token file is a Parquet folder with one row per block: ``part`` and
``block`` give the order, ``doc_ids`` and ``counts`` say which documents it
holds and how many ids each has, and ``words`` are their Simple-8b words.
``offsets`` tell where each document's words begin, so any document can be
decoded alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manaflow.llm.packing import pack, unpack
from manaflow.llm.tokens import encoder
from manaflow.operators.ordering import part_offsets
from manaflow.session import ship_package

BLOCK_IDS = 1 << 18
_BLOCKS = (
    "part int, block int, doc_ids array<bigint>, counts array<bigint>, offsets array<bigint>, words binary, n_ids bigint"
)


def write_token_file(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode every (doc_id, text) row whole, append ``end_id`` and write the ids to ``path``.

    ``tokenizer`` is the content of a tokenizer file. Rows are ordered by id,
    nulls first, then text; a null text is an empty one and has only the end
    id. Each task writes one range of ids and holds one block at a time.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, block, part, size = encoder(tokenizer), 0, 0, 0
        held: list[tuple[int | None, int, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            sizes = np.array([len(words) for _, _, words in held])
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                "doc_ids": pa.array([[x[0] for x in held]], pa.list_(pa.int64())),
                "counts": pa.array([[x[1] for x in held]], pa.list_(pa.int64())),
                "offsets": pa.array([np.cumsum(sizes) - sizes], pa.list_(pa.int64())),
                "words": pa.array([np.concatenate([x[2] for x in held]).astype("<u8").tobytes()], pa.binary()),
                "n_ids": pa.array([sum(x[1] for x in held)], pa.int64()),
            })

        for batch in batches:
            for part, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "text"))):
                ids = np.append(tokens.ids(text or ""), np.uint32(end_id))
                held.append((doc_id, len(ids), pack(ids)))
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield close()
                    held, block, size = [], block + 1, 0
        if held:
            yield close()

    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    dealt.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(encode, _BLOCKS).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) for every document of a token file.

    ``start`` is the number of ids before it, and ``ids_crc32`` the checksum
    of its decoded ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    sizes = blocks.select("part", "block", "n_ids")
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(part_offsets(sizes, "part", "n_ids", "before"), "part").select(
        "part", "block", (F.col("before") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("start")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], "<u8")).astype("<u4")
                counts = np.array(row["counts"])
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["start"] + ends - counts, pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends, counts)], pa.int64()),
                })

    return blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "counts", "words").mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
