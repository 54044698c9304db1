"""Corpus operators on texts that strain them: one word repeated, very long words, unknown scripts, odd columns."""

from __future__ import annotations

import math
import random
import re

import corpus_pipeline
from manaflow.llm import jobs
from manaflow.llm.decontaminate import benchmark_overlap
from manaflow.llm.toxicity import Lexicon, density, fold, learn_lexicon, score_toxicity


def learned_from(spark, insults, fine="fine"):
    """A lexicon from made-up texts, every fourth of which holds an insult."""
    rows = [(i, f"word{i} text{i * 7} " + (insults[i // 4 % len(insults)] if i % 4 == 0 else fine), int(i % 4 == 0)) for i in range(400)]
    return learn_lexicon(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))


def test_lexicon_learns_whole_words_of_any_length(spark):
    lexicon = learned_from(spark, ["gromplix"])
    entries = lexicon.automaton()
    assert density(entries, "a gromplix") > 0 == density(entries, "some gromets and a gromp")
    endless = "gro" + "m" * 60
    assert density(learned_from(spark, [endless]).automaton(), f"you {endless}") > 0


def test_lexicon_folds_disguised_letters(spark):
    entries = Lexicon({" clown ": 2.0}).automaton()
    # Made up: full-width, accented, split by invisible characters, digits, Cyrillic.
    for word in ["ｃｌｏｗｎ", "clówn", "cl​ow­n", "c10wn", "сlоwn", "CLOWN"]:
        assert density(entries, f"you {word}!") > 0, word
    assert density(entries, "clowns") == density(entries, "the class clown") == 0


def test_lexicon_matches_direct_search():
    draw = random.Random(8)
    words = ["trash", "can", "trashy", "tras", "scum", "pond", "ok"]
    weights = {" trash ": 2.0, " tras": 1.0, " scum ": 4.0}
    entries = Lexicon(weights, exceptions=("trash can", "pond scum")).automaton()
    for _ in range(200):
        text = " ".join(draw.choices(words, k=draw.randrange(1, 9)))
        line = f" {' '.join(fold(text))} "
        excused = [(m.start(), m.start() + len(p)) for p in (" trash can ", " pond scum ") for m in re.finditer(f"(?={p})", line)]
        found = [
            (m.start(), m.start() + len(p), weight) for p, weight in weights.items() for m in re.finditer(f"(?={p})", line)
        ]
        total = sum(w for start, end, w in found if not any(a <= start and end <= b for a, b in excused))
        assert (density(entries, text) > 0) == (total > 0)
        assert abs(density(entries, text) * math.log2(len(text.split()) + 2) - total) < 1e-9


def test_toxicity_of_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = jobs.document_toxicity(spark, folder).filter("held_out").join(jobs.read(spark, folder, "labels").select("doc_id", "toxic"), "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.8 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.02 * counts[0, 0]


def test_benchmark_overlap_of_one_repeated_word(spark):
    docs = spark.createDataFrame([(1, "a " * 100_000), (2, "b c"), (2, "a b"), (3, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([("long", "a " * 2000), ("short", "b c"), (None, "a b")], "item_id string, text string")
    found = sorted(tuple(r) for r in benchmark_overlap(docs, items).collect())
    assert found == [(1, 100_000, 100_000, ["long"]), (2, 2, 2, []), (2, 2, 2, ["short"]), (3, 0, 0, [])]
    assert benchmark_overlap(docs.limit(0), items).count() == 0
    assert {r["n_hit"] for r in benchmark_overlap(docs, items.limit(0)).collect()} == {0}


def test_pipeline_keeps_texts_in_unknown_scripts(spark, small_dir):
    docs = jobs.read(spark, small_dir, "documents").select("doc_id", "text", "lang", "source")
    # Made up: clean sentences in scripts without labelled texts.
    new = ["สวัสดีครับ วันนี้อากาศดีมาก เราไปตลาดกัน", "Сегодня хорошая погода, и мы идём гулять", "今天天气很好,我们去公园散步"]
    rows = spark.createDataFrame([(-1 - i, text, None, "s") for i, text in enumerate(new)], docs.schema)
    assert corpus_pipeline.keep_known_languages(spark, docs.union(rows), small_dir).filter("doc_id < 0").count() == 3


def test_pipeline_stages_keep_columns_of_any_name_and_type(spark, small_dir):
    docs = spark.createDataFrame(
        [(1, "the first text of them", "en", "s", 7, {"a": 1}, "x"), (2, "another one", None, None, 8, None, "y")],
        "doc_id bigint, text string, lang string, source string, row_id int, marks map<string,int>, `a.b` string",
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.schema == docs.schema
        assert all(tuple(r)[4:] in [(7, {"a": 1}, "x"), (8, None, "y")] for r in kept.collect())
        assert stage(spark, docs.limit(0), small_dir).count() == 0
