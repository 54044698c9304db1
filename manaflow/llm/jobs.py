"""Corpus jobs: each reads the tables of a source folder and applies one operator to all rows.

``documents`` holds (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.llm.byte_bpe import check_round_trip
from manaflow.llm.chat import ChatTemplate, format_conversations, read_turns
from manaflow.llm.decontaminate import benchmark_overlap
from manaflow.llm.exact import exact_duplicates
from manaflow.llm.language import identify_languages, train_languages
from manaflow.llm.lines import drop_lines, dropped_lines
from manaflow.llm.mixing import mix_sources
from manaflow.llm.near import near_duplicates
from manaflow.llm.prefix_trie import prefix_trie
from manaflow.llm.spelling import count_words, spelling_variants
from manaflow.llm.token_counts import count_tokens
from manaflow.llm.token_files import read_token_file, write_token_file
from manaflow.llm.toxicity import learn_lexicon, score_toxicity
from manaflow.session import work_dir

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def tokenizer_content(folder: str | None = None, name: str = TOKENIZER) -> str:
    """A tokenizer file of a folder, by default of the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read(spark, source_dir, "documents")
    model = train_languages(docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels that are not held out."""
    docs = read(spark, source_dir, "documents")
    labels = read(spark, source_dir, "labels").filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int"))
    lexicon = learn_lexicon(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = score_toxicity(docs, lexicon)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document occur in benchmark items, and in which."""
    found = benchmark_overlap(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mix_sources(read(spark, source_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = near_duplicates(read(spark, source_dir, "documents"))
    return found.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document after the removal of lines that repeat across documents, as a digest."""
    docs = read(spark, source_dir, "documents")
    kept = drop_lines(docs, dropped_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    return exact_duplicates(read(spark, source_dir, "documents"))


def packed_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents to a token file and read back where each one lies."""
    path = work_dir(spark, "tokens")
    write_token_file(read(spark, source_dir, "documents"), tokenizer_content(), path)
    return read_token_file(spark, path)


def line_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document and of each of its lines."""
    return count_tokens(read(spark, source_dir, "documents"), tokenizer_content())


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format (conv_id, turn, role, text) rows and read turns and learned text back from the output.

    ``valid`` says whether a conversation's roles follow the template's order.
    """
    done = format_conversations(turns, template).select(
        "conv_id", "valid", "formatted", read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "").alias("learned"),
    )
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid",
    )


def word_forms(docs: DataFrame) -> DataFrame:
    """The likeliest intended form of every frequent word in ``docs`` (text)."""
    return spelling_variants(count_words(docs))


def byte_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level token ids of every document and the text decoded from them, as digests."""
    return check_round_trip(read(spark, source_dir, "documents"), tokenizer_content(name=BYTE_RANKS))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """How conversations share their beginnings, and what could be saved by that."""
    return prefix_trie(turns, conversations)
