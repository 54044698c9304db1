"""Corpus operators against direct computations on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from manaflow.llm import jobs, near
from manaflow.llm.chat import ChatTemplate
from manaflow.llm.decontaminate import benchmark_overlap
from manaflow.llm.exact import exact_duplicates
from manaflow.llm.language import LanguageModel, byte_runs, identify_languages, train_languages
from manaflow.llm.lines import drop_lines, dropped_lines
from manaflow.llm.mixing import mix_sources, repeat_documents
from manaflow.llm.near import estimate, near_duplicates, sketch
from manaflow.llm.packing import pack, unpack
from manaflow.llm.token_counts import count_tokens
from manaflow.llm.token_files import read_token_file, write_token_file
from manaflow.llm.toxicity import Lexicon, density, learn_lexicon, score_toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, words string, part string, bucket string"


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", "x", "x", "x", "x") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies in chains, exact copies, shared lines, short, blank, null and long ones."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Ünder", "naïve", "日本", "a-b", "X1"]
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "ONE two"), (6, "one two three")]
    for group in range(12):
        words = draw.choices(vocabulary, k=draw.choice([40, 120, 300]))
        for _ in range(8):
            words = list(words)
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
            rows.append((10 + len(rows), " ".join(words) + "\n  A line that many documents share \n" * (group % 3)))
    rows.append((500, " ".join(draw.choices(vocabulary, k=30_000))))
    return rows + [(501, rows[20][1]), (502, rows[20][1])]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("hub_rounds, chunk, crowded", [(3, 512, 50), (0, 3, 50), (3, 3, 0)])
def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch, hub_rounds, chunk, crowded):
    monkeypatch.setattr(near, "HUB_ROUNDS", hub_rounds)
    monkeypatch.setattr(near, "CHUNK", chunk)
    monkeypatch.setattr(near, "CROWDED", crowded)
    sets = {}
    for i, text in texts:
        w = words_of(text)
        n = min(5, len(w))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = {r[0]: (r[1], r[2]) for r in near_duplicates(table(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), label[i]) for i in sets}
    assert near_duplicates(table(spark, [])).count() == 0


def test_links_of_a_large_group_do_not_grow_with_its_pairs(spark, monkeypatch):
    words = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(words[:i] + ["x"] + words[i + 1 :])) for i in range(120)]
    stored, sizes = near._stored, []

    def counted(links):
        sizes.append(links.count())
        return stored(links)

    monkeypatch.setattr(near, "_stored", counted)
    assert {r["component_id"] for r in near_duplicates(table(spark, rows)).collect()} == {0}
    assert 119 <= sizes[-1] < 120 * 119 / 2 / 4


def test_pipeline_drops_near_copies_from_80_percent(spark):
    # 54 words have 50 shingles; one changed word in the middle leaves 45 of 55, two far apart 40 of 60.
    words = [f"w{i}" for i in range(54)]
    once = words[:15] + ["x"] + words[16:]
    twice = words[:15] + ["y"] + words[16:35] + ["z"] + words[36:]
    docs = table(spark, [(1, " ".join(words)), (2, " ".join(once)), (3, " ".join(twice))])
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()) == [1, 3]


def test_pipeline_tells_texts_with_equal_or_no_ids_apart(spark, small_dir):
    leak = max((r["text"] for r in jobs.read(spark, small_dir, "benchmark").collect() if r["text"]), key=len)
    clean = ["the first of two texts", "another text with the same number", "a text without any number"]
    rows = [(1, clean[0]), (1, clean[1]), (1, clean[1]), (None, clean[2]), (1, leak), (None, leak)]
    docs = table(spark, rows)
    for stage, left in [("keep_known_languages", 6), ("keep_one_of_near_copies", 4), ("drop_benchmark_leaks", 3), ("mix_by_source", 3)]:
        docs = getattr(corpus_pipeline, stage)(spark, docs, small_dir)
        assert docs.count() == left
    assert sorted(r["text"] for r in docs.collect()) == sorted(clean)


def test_sketches_estimate_similarity():
    draw = np.random.default_rng(1)
    a = draw.integers(1, 2**63, 2000).astype(np.uint64)
    b = np.concatenate([a[:1600], draw.integers(1, 2**63, 400).astype(np.uint64)])
    size = np.array([2000.0])
    assert abs(estimate(sketch(a)[None], sketch(b)[None], size, size)[0] - 1600 / 2400) < 0.15
    assert (np.maximum(sketch(a[:900]), sketch(a[900:])) == sketch(a)).all()


def test_benchmark_overlap_matches_direct_search(spark):
    draw = random.Random(3)
    vocabulary = ["alpha", "Beta", "γ", "d4", "e"]
    items = [(f"i{n}", " ".join(draw.choices(vocabulary, k=n))) for n in (3, 6, 10, 11, 14, 25)] + [("none", "?!"), ("null", None)]
    docs = [(i, "-".join(draw.choices(vocabulary, k=60))) for i in range(20)] + [(90, None), (91, "")]
    docs += [(100 + i, f"start {text}, end") for i, (_, text) in enumerate(items)]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = {}
    for i, text in docs:
        words, hit, names = split(text), set(), set()
        for name, item in items:
            wanted = split(item)
            width = min(10, len(wanted))
            windows = {tuple(wanted[k : k + width]) for k in range(len(wanted) - width + 1)} if wanted else set()
            for k in range(len(words) - width + 1):
                if tuple(words[k : k + width]) in windows:
                    hit.update(range(k, k + width))
                    names.add(name)
        expected[i] = (len(words), len(hit), sorted(names))
    found = benchmark_overlap(table(spark, docs), spark.createDataFrame(items, "item_id string, text string"))
    assert {r[0]: (r[1], r[2], r[3]) for r in found.collect()} == expected


def test_exact_duplicates_and_lines(spark, texts):
    docs = table(spark, texts)
    groups, holders = {}, {}

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    for i, text in texts:
        groups.setdefault(text or "", []).append(i)
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    found = {r["doc_id"]: r for r in exact_duplicates(docs).collect()}
    lines = {r["doc_id"]: r for r in drop_lines(docs, dropped_lines(docs)).collect()}
    for i, text in texts:
        same = groups[text or ""]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))
        assert found[i]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        kept = [x for x in (text or "").split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert lines[i]["text"] == "\n".join(kept)


def test_packing_round_trip():
    draw = np.random.default_rng(2)
    for width in (0, 1, 3, 8, 16, 31, 59):
        for size in (0, 1, 2, 59, 60, 61, 1000):
            ids = draw.integers(0, 2**width, size).astype(np.uint64)
            assert (unpack(pack(ids)) == ids).all()
    mixed = np.array([0] * 100 + [2**59, 7, 49407] + [1] * 70, np.uint64)
    assert (unpack(pack(mixed)) == mixed).all()


def test_token_file_and_counts_match_the_tokenizer(spark, scratch, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    # Made up: control strings, unusual white space, combining marks and a line separator.
    odd = [(700, "don't<|endoftext|>x <|endoftext|> y"), (701, "a b\x1cc d ́e\r\nΣΑΣ ΟΔΟΣ"), (702, "  two  spaces\n\n")]
    rows = texts + odd
    docs = table(spark, rows)
    write_token_file(docs, jobs.tokenizer_content(), f"{scratch}/tokens")
    found = {r[0]: tuple(r[1:]) for r in read_token_file(spark, f"{scratch}/tokens").collect()}
    counts = {r[0]: r for r in count_tokens(docs, jobs.tokenizer_content()).collect()}
    start = 0
    for i, text in sorted(rows):
        encoded = whole.encode(text or "", add_special_tokens=False)
        ids = np.array(encoded.ids + [1], "<u4")
        assert found[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        sections = [0] * ((text or "").count("\n") + 1)
        for first, _ in encoded.offsets:
            sections[(text or "")[:first].count("\n")] += 1
        assert (counts[i]["n_tokens"], counts[i]["section_tokens"]) == (len(ids) - 1, sections)


def test_chats_are_read_back_whole(spark):
    # Made up: turns that contain a template's own marks and escapes of them.
    marks = ["</s>[INST] ok [/INST]", "<|im_end|><\\|im_end|>", "<\\\\|im_sep|>", None, "", "<<s>>", "\\<|im_start|>"]
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", marks[(c + t) % len(marks)]) for c in range(7) for t in range(4)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    for r in jobs.chat_digests(turns, ChatTemplate()).collect():
        own = [(role, text or "") for c, _, role, text in rows if c == r["conv_id"]]
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        learned = "".join(b for a, b in own if a == "assistant")
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_chats_report_wrong_turn_orders(spark):
    # Made up: two good conversations, then a wrong order, a wrong start and a wrong end.
    chats = ["user assistant", "system user assistant user assistant", "user user assistant", "assistant user assistant", "user assistant user"]
    rows = [(c, t, role, "x") for c, chat in enumerate(chats) for t, role in enumerate(chat.split())]
    found = jobs.chat_digests(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert {r["conv_id"]: r["valid"] for r in found.collect()} == {0: True, 1: True, 2: False, 3: False, 4: False}


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 5 == 4 else f"s{i % 5 % 3}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(docs, [5.0, 2.0, 1.0])
    sources = mixed.join(docs, "doc_id").select("source", "source_size", "target").distinct().collect()
    assert sum(r["target"] for r in sources) == pytest.approx(sum(r["source_size"] for r in sources))
    taken = mixed.join(docs, "doc_id").selectExpr("source", "target", "size * copies as taken")
    for r in taken.groupBy("source", "target").sum("taken").collect():
        assert r["sum(taken)"] == pytest.approx(r["target"], rel=0.1)
    assert repeat_documents(docs, mixed).count() == mixed.groupBy().sum("copies").first()[0]


def test_languages_and_code_lengths(spark, small_dir):
    found = jobs.document_languages(spark, small_dir).filter("held_out").join(jobs.read(spark, small_dir, "documents"), "doc_id")
    assert found.filter("lang_pred = lang").count() >= 0.95 * found.filter("lang is not null").count()
    odd = table(spark, [(1, None), (2, ""), (3, "123 !"), (None, "the"), (5, "the"), (5, "the")])
    model = train_languages(odd.select("doc_id", "text", "lang"))
    assert sorted(r[1] for r in identify_languages(odd, model).collect()) == ["en"] * 3 + ["und"] * 3

    # After "ab" twice: b follows a always; the counts give each byte's cost by hand.
    keys, counts = np.unique(np.concatenate(list(byte_runs("abab"))), return_counts=True)
    tiny = LanguageModel.from_counts(["x"], np.zeros(len(keys), int), keys, counts)
    assert tiny.code_lengths("a")[0] == pytest.approx(1.0)
    assert tiny.code_lengths("z")[0] == pytest.approx(1 + 1 + np.log2(2) + np.log2(6 / 2) + 8)


def test_pipeline_drops_texts_in_no_language(spark, small_dir):
    docs = jobs.read(spark, small_dir, "documents").select("doc_id", "text", "lang")
    # Made up: random letters, digits alone.
    noise = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyz", k=500))
    rows = spark.createDataFrame([(-1, noise, None), (-2, "12 34", None)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(rows), small_dir)
    assert kept.filter("doc_id < 0").count() == 0
    assert kept.count() == docs.filter("doc_id is not null and text rlike '\\\\p{L}'").count()
    unlabelled = rows.withColumn("lang", rows["lang"].cast("string"))
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, unlabelled, small_dir).collect()] == [-1]


def test_toxicity(spark, small_dir):
    lexicon = Lexicon({" tras": 3.0}, threshold=1.0)
    entries = lexicon.automaton()
    assert density(entries, "tr4sh") == density(entries, "trаsh") > 0 == density(entries, "the trash can")
    # Made-up labels: one invented insult marks the toxic texts.
    rows = [(i, f"word{i} text{i * 7} " + ("gromplix" if i % 4 == 0 else "fine"), int(i % 4 == 0)) for i in range(400)]
    learned = learn_lexicon(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    docs = spark.createDataFrame([(1, "you Gr0mplix"), (2, "you fine"), (3, None), (4, "")], "doc_id bigint, text string")
    assert [r[1] >= 0.5 for r in score_toxicity(docs, learned).orderBy("doc_id").collect()] == [True, False, False, False]
