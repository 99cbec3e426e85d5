"""Operators on passages, lines, near copies, test items and tokens, against brute force."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from texts_made import corpus, documents

from brandpulse.llm import byte_pairs, contamination, graph, lines, near_copies, passages

TEXTS = corpus()
BLANK = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@pytest.mark.parametrize("sizes", [{}, {"bucket_bytes": 1500, "longest": 20}])
def test_repeated_passages(spark, sizes):
    words = [WORD.findall(t or "") for t in TEXTS]
    first = {}
    for i, w in enumerate(words):
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at:at + 50]), i)
    expected = {}
    for i, w in enumerate(words):
        gone = {k for at in range(len(w) - 49) if first[tuple(w[at:at + 50])] < i for k in range(at, at + 50)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    out = passages.drop_repeats(documents(spark, TEXTS), ["doc_id", "a.b"], **sizes)
    assert {r.row.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in out.collect()} == expected
    assert sum(n for _, n, _ in expected.values()) > 1000


def test_passages_of_one_word_and_of_repeated_ids(spark):
    same = " ".join(f"w{i}" for i in range(70))
    rows = [(1, "la " * 900), (2, "la " * 700 + "x"), (3, same), (3, same), (3, f"{same} {same} y"), (3, "z"), (4, same + " end"), (None, same)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for sizes in ({}, {"bucket_bytes": 500, "longest": 64}):
        out = passages.drop_repeats(docs, ["doc_id"], **sizes).collect()
        assert sorted((r.row.doc_id or 0, r.n_words, r.n_removed) for r in out) == \
            [(0, 70, 0), (1, 900, 0), (2, 701, 700), (3, 1, 0), (3, 70, 0), (3, 70, 0), (3, 141, 0), (4, 71, 70)]


def fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    prints = [fingerprint(t) for t in TEXTS]
    group = list(range(len(prints)))
    for _ in group:
        for i, p in enumerate(prints):
            group[i] = min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4)
    out = near_copies.group_near_copies(documents(spark, TEXTS)).collect()
    assert {r.id: (r.fingerprint % (1 << 64), r.component_id) for r in out} == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}
    left = near_copies.drop_near_copies(documents(spark, TEXTS))
    assert left.columns == documents(spark, TEXTS).columns
    assert {r.doc_id for r in left.collect()} == set(group)


def test_links_within_full_bands(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 6)
    prints = sorted({int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (40, 2))})
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = list(range(len(prints)))
    for _ in range(10):
        for i, j in pairs:
            expected[i] = expected[j] = min(expected[i], expected[j])
    table = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    found = {r.id: r.component for r in near_copies.link(table, tile_rows=7).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == expected


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 501), (502, 500)]
    found = {r.id: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {501: 500, 502: 500}


@pytest.mark.parametrize("sizes", [{}, {"max_lines": 0}, {"max_lines": 0, "probes": 3}])
def test_shared_lines(spark, sizes):
    held = defaultdict(set)
    for i, t in enumerate(TEXTS):
        for line in (t or "").split("\n"):
            key = lower(line.strip(BLANK))
            if len(key) >= 40:
                held[key].add(i)
    expected = {}
    for i, t in enumerate(TEXTS):
        split = (t or "").split("\n")
        kept = [x for x in split if len(h := held.get(lower(x.strip(BLANK)), set())) < 5 or i == max(h)]
        expected[i] = (len(split), len(split) - len(kept), "\n".join(kept))
    out = lines.drop_shared_lines(documents(spark, TEXTS), ["doc_id", "row"], shard_lines=1, **sizes)
    assert {r.row.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in out.collect()} == expected
    assert sum(n for _, n, _ in expected.values()) > 20


def test_perfect_hash():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64)
    keys = np.unique(keys)
    assert sorted(lines.PerfectHash(keys).find(keys)) == list(range(len(keys)))
    assert (lines.PerfectHash(keys[:0]).find(keys[:3]) == -1).all()


@pytest.mark.parametrize("set_bytes", [1 << 20, 5000])
def test_leaked_items(spark, set_bytes):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("b", TEXTS[4]), ("a", TEXTS[9]), (None, "w1, W2"), ("c", None), ("d", "..."), ("e", " ".join(word.findall(lower(TEXTS[12]))[3:17]).upper())]
    grams = defaultdict(set)
    for item, t in items:
        w = word.findall(lower(t))
        n = min(13, len(w))
        for at in range(len(w) - n + 1 if w else 0):
            grams[tuple(w[at:at + n])].add(item or "")
    expected = {}
    for i, t in enumerate(TEXTS):
        w, hit, ids = word.findall(lower(t)), set(), set()
        for at in range(len(w)):
            for n in {len(g) for g in grams}:
                if found := grams.get(tuple(w[at:at + n])) if at + n <= len(w) else None:
                    hit |= set(range(at, at + n))
                    ids |= found
        expected[i] = (len(w), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(w))
    table = spark.createDataFrame(items, "item_id string, text string")
    out = contamination.find_leaks(documents(spark, TEXTS), table, ["doc_id"], max_set_bytes=set_bytes).collect()
    assert {r.row.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in out} == expected
    for r in out:
        if r.n_hit == 0:
            assert r.clean_text == (TEXTS[r.row.doc_id] or "")
        else:
            assert len(word.findall(lower(r.clean_text))) == r.n_words - r.n_hit


def test_encoding(spark):
    path = byte_pairs.default_ranks()
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    odd = ["<|endoftext|> it's I'll 'll' ''s", "a" * 5000, "ab1" * 3000, " " * 3000 + "x", "\n \n　 " * 700, "don't" * 900, "日本語" * 2000, "'" * 999 + "ll", "👩‍👩‍👧" * 500]
    texts = TEXTS + odd
    for leaf in (1 << 14, 97, 7):
        encoder = byte_pairs.Encoder(byte_pairs.read_ranks(path), leaf)
        for t in texts:
            ids = encoder.encode(t or "")
            assert ids.tolist() == whole.encode_ordinary(t or ""), (leaf, (t or "")[:50])
            assert encoder.decode(ids) == (t or "").encode()
    out = byte_pairs.encode_texts(documents(spark, texts), ["doc_id"], path).collect()
    for r in out:
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(texts[r.row.doc_id] or "")
        assert r.decoded.decode() == (texts[r.row.doc_id] or "") and r.n_tokens == len(r.ids) // 4


def test_empty_tables(spark):
    docs = documents(spark, TEXTS).limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    assert passages.drop_repeats(docs, ["doc_id"]).count() == 0
    assert near_copies.group_near_copies(docs).count() == 0
    assert lines.drop_shared_lines(docs, ["doc_id"]).count() == 0
    assert contamination.find_leaks(docs, items, ["doc_id"]).count() == 0
    assert contamination.find_leaks(documents(spark, TEXTS), items, ["doc_id"]).where("n_hit > 0").count() == 0
