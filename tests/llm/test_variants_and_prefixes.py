"""Spelling variants, byte-level tokens and shared beginnings against direct computations."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from manaflow.llm.byte_bpe import SPLIT_PATTERN, ByteEncoder, check_round_trip, encode_bytes, read_ranks
from manaflow.llm.jobs import BYTE_RANKS, tokenizer_content
from manaflow.llm.prefix_trie import prefix_trie
from manaflow.llm.spelling import count_words, spelling_variants

EMPTY = hashlib.sha256(b"").hexdigest()


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    draw = random.Random(2)
    words = {"".join(draw.choices("aabé", k=draw.randrange(1, 7))): draw.choice([5, 5, 6, 30, 150, 151, 800, 5000]) for _ in range(250)}
    words |= {"x" * 40: 5, "x" * 41: 26, "x" * 42: 130, "alone": 7}
    expected = {}
    for word, n in words.items():
        around = sorted((-words[other], other) for other in words if near(word, other))
        form = around[0][1] if around and -around[0][0] >= 5 * n else None
        expected[word] = (form, n, len(around), words[form] if form else None)
    root = lambda word: root(expected[word][0]) if expected[word][0] else word
    found = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()
    assert {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected
    assert {r["word"]: r["root"] for r in found} == {word: root(word) for word in words}
    assert len(found) == len(words)


def test_words_are_runs_of_letters(spark):
    rows = [(None, "x"), ("", "x"), ("Ärger-ärger ÄRGER2Ärger", "x"), ("plain PLAIN plain" + " plainly" * 5, "x")]
    docs = spark.createDataFrame(rows, "text string, word string")
    assert {tuple(r) for r in count_words(docs, 5, 2).collect()} == {("Ärger", 3), ("plain", 3), ("plainly", 5)}
    assert spelling_variants(count_words(docs.limit(0))).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_content(name=BYTE_RANKS)


def test_byte_encoding_matches_the_public_library(ranks):
    import tiktoken

    known = read_ranks(ranks)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    draw = random.Random(4)
    texts = ["", " ", "a" * 5000, "don't  stop\n\n now ", "日本語 ünï 123,456", "\x1c\x85 x", "".join(draw.choices("abcdefgh", k=20_000))]
    texts += ["".join(draw.choices("aabbcdet h'é \n9", k=draw.randrange(60))) for _ in range(300)]
    encoder = ByteEncoder(known)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids).decode() == text


def test_lower_ranks_that_appear_late_go_first():
    import tiktoken

    # Made-up ranks in random order, so that a merge often makes a pair of lower rank.
    draw = random.Random(8)
    tokens = sorted({"".join(draw.choices("abc", k=draw.randrange(2, 7))).encode() for _ in range(150)})
    draw.shuffle(tokens)
    ranks = {bytes([b]): b for b in range(256)} | {token: 256 + i for i, token in enumerate(tokens)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["".join(draw.choices("abc", k=draw.randrange(1, 80))) for _ in range(300)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in ByteEncoder(ranks).encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_byte_tokens_of_odd_rows(spark, ranks):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "né", "x"), (2, "né", "x")], "doc_id bigint, text string, ids string")
    found = sorted((r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in check_round_trip(docs, ranks).collect())
    assert found[0] == found[1] == (0, EMPTY, EMPTY)
    assert found[2] == found[3] and found[2][2] == hashlib.sha256("né".encode()).hexdigest()
    assert sum(len(r["ids"]) for r in encode_bytes(docs, ranks).collect()) == 4 * sum(f[0] for f in found)
    assert encode_bytes(docs.limit(0), ranks).count() == 0


def expected_trie(conversations):
    """(conv_id, depth) -> the other columns, node by node."""
    nodes = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(i)
    children = Counter(path[:-1] for path in nodes if path)
    out = {}
    for path, members in nodes.items():
        under = [p for p in nodes if p[: len(path)] == path]
        ends = sorted(i for i in members if len(conversations[i]) == len(path))
        out[min(members), len(path)] = (
            min(nodes[path[:-1]]) if path else None, len(members), children[path], sum(not children[p] for p in under),
            sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in under if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return out


def test_prefix_trie_matches_all_prefixes(spark):
    # Made-up chats over few texts, some longer than two rows of turn columns, some equal, two without turns.
    draw = random.Random(6)
    chats = {i: tuple((draw.choice(["user", "bot"]), draw.choice(["", "hi you", "a b c"])) for _ in range(draw.randrange(0, 5))) for i in range(-5, 60)}
    long = tuple(("user", f"turn {i}") for i in range(21))
    chats |= {70_000: long, 70_001: long, 200_000: long[:18] + (("bot", "x"),), 200_001: long[:8], 5: (), 200_002: long[:16] + long}
    rows = [(i, None if place == 0 else place, role or None, text or None, "x") for i, turns in chats.items() for place, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "hi", "x")], "conv_id bigint, turn int, role string, text string, node string")
    named = spark.createDataFrame([(i,) for i in chats], "conv_id bigint")
    found = prefix_trie(turns, named).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected_trie(chats)
    assert len(found) == len(expected_trie(chats))
    only = prefix_trie(turns.limit(0), named.limit(2)).collect()
    assert len(only) == 1 and (only[0]["n_convs"], only[0]["n_leaves"], only[0]["depth"]) == (2, 1, 0)
    assert prefix_trie(turns.limit(0)).count() == 0
