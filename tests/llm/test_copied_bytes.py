"""Repeated strings of bytes, and the suffix arrays that find them, against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from texts_made import corpus, documents

from brandpulse.llm import suffixes
from brandpulse.llm.copied_bytes import drop_copied_bytes


def expected(texts, width):
    texts = [(t or "").encode() for t in texts]
    found = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if found[t[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        spans = sum(g and not before for g, before in zip(gone, [False] + gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("width, seed, bucket", [(40, 20, 256), (40, 12, 2), (100, 50, 5)])
def test_same_as_brute_force(spark, width, seed, bucket):
    rng = random.Random(width)
    texts = corpus(n=90)
    passage = "a passage that many documents share, with words around it that differ " * 2
    texts += [f"{rng.random()} {passage[rng.randrange(40):]} {rng.random()}" for _ in range(60)]
    texts += ["ab" * 300, "x" * 500, "x" * 499, "aab" * 120 + "c" + "aab" * 120, texts[3], texts[3]]
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           drop_copied_bytes(documents(spark, texts), ["doc_id", "id", "a.b"], width=width, seed=seed, bucket_strings=bucket).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, width)


def test_repeated_missing_ids_and_no_rows(spark):
    text, other = " ".join(map(str, range(60))), " ".join(map(str, range(30, 90)))
    rows = [(1, text), (1, text), (1, other), (None, "alone " + " ".join(map(str, range(200, 230)))), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.row.doc_id or 0, r.n_bytes, r.n_removed) for r in drop_copied_bytes(docs, ["doc_id"], width=50, seed=25).collect())
    shared = len(" " + " ".join(map(str, range(30, 60))))
    assert got == sorted([(1, len(text), len(text))] * 2 + [(1, len(other), shared - 1), (0, 6 + 30 * 4 - 1, 0), (0, 0, 0)])
    assert drop_copied_bytes(docs.limit(0), ["doc_id"]).count() == 0


def test_suffix_arrays():
    rng = random.Random(8)
    for _ in range(300):
        texts = [[rng.randrange(1, rng.choice([2, 3, 9])) for _ in range(rng.randrange(30))] + [0] for _ in range(rng.randrange(1, 5))]
        symbols, first = np.array(sum(texts, [])), np.cumsum([0] + [len(t) for t in texts])
        order = suffixes.suffix_array(symbols, first)
        shared = suffixes.common_with_previous(symbols, order)
        for lo, t in zip(first, texts):
            places = sorted(range(len(t)), key=lambda i: t[i:])
            assert (order[lo:lo + len(t)] - lo).tolist() == places
            for before, i in zip(places, places[1:]):
                assert shared[lo + i] == next(k for k in range(len(t)) if t[before + k] != t[i + k])
