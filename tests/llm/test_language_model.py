"""The language model: counts against brute force, sums of probabilities, and accuracy on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
from texts_made import corpus, documents

from brandpulse.llm import language_model as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) + [None]


def test_counts_and_base_scores(spark):
    texts = corpus()
    docs = documents(spark, texts)
    learned = lm.learn(docs.where("doc_id % 4 != 1"), top=20, frequent=50)
    counts = Counter(t for i, text in enumerate(texts) if i % 4 != 1 for t in tokens(text))
    total = sum(counts.values())
    assert (learned.vocabulary.tokens, learned.vocabulary.distinct) == (total, len(counts))
    out = {r.id: r for r in lm.score_texts(docs, learned).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        own = tokens(text)
        assert (out[i].n_tokens, out[i].n_known) == (len(own), sum(t in counts for t in own))
        assert math.isclose(out[i].base_score, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), rel_tol=1e-9)
        assert math.isfinite(out[i].score) and out[i].score < 0


def test_repeated_ids_and_few_frequent_words(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d"), (None, "a"), (None, "e e"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learned = lm.learn(docs, top=2, frequent=1)
    total = sum(len(tokens(t)) for _, t in rows)
    counts = Counter(w for _, t in rows for w in tokens(t))
    base = [(i or 0, len(tokens(t)), round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)), 6)) for i, t in rows]
    assert sorted((r.id or 0, r.n_tokens, round(r.base_score, 6)) for r in lm.score_texts(docs, learned).collect()) == sorted(base)


def random_model(seed=5):
    """Three words that are classes of their own, and classes of 5, 1 and 21 words."""
    model = lm.Model(np.array([0, 1, 2, 3, 8, 9, 30]), 8)
    rng = np.random.default_rng(seed)
    model.replace(np.concatenate([rng.normal(0, 0.5, p.size) for p in model.parts()]))
    return model


def test_probabilities_sum_to_one():
    model = random_model()
    sequence = np.full(lm.REACH + 3, 30)
    sequence[lm.REACH:] = [4, 7, 2]
    chances = []
    for c in range(30):
        sequence[-1] = c
        chances.append(math.exp(model.log_probabilities(sequence)[-1]))
    assert math.isclose(sum(chances), 1, rel_tol=1e-5)


def test_same_probabilities_word_by_word(monkeypatch):
    """Many places at once, over several blocks, against one place at a time in plain Python."""
    monkeypatch.setattr(lm, "ROWS", 3)
    monkeypatch.setattr(lm, "PLACES", 10)
    model, rng = random_model(), np.random.default_rng(2)
    sequence = np.concatenate([np.full(lm.REACH, 30), rng.integers(0, 30, 25), np.full(lm.REACH, 30), rng.integers(0, 30, 9)])
    found = model.log_probabilities(sequence)
    share = lambda scores, own: scores[own] - math.log(sum(math.exp(s) for s in scores))
    for at in range(lm.REACH, len(sequence)):
        word = sequence[at]
        if word == 30:
            assert found[at] == 0
            continue
        expected = np.ones(9)
        expected[:-1] = sum(model.reach[j, :, 0] * (model.context[:, model.class_of[w]] + model.own_context[:, w]) for j, w in enumerate(sequence[at - lm.REACH:at][::-1]))
        c = model.class_of[word]
        first, last = model.first[c:c + 2]
        within = share([float(expected @ model.own_output[:, w]) for w in range(first, last)], word - first)
        assert math.isclose(found[at], share([float(expected @ model.output[:, k]) for k in range(6)], c) + within, abs_tol=1e-4)


def test_words_of_one_class_are_told_apart_by_context(spark):
    """Words that begin alike share a class; only their own vectors can tell which follows which."""
    rng = random.Random(4)
    texts = [" ".join(f"{a} same{a}" for a in rng.choices(["red", "blue", "green", "white"], k=60)) for _ in range(600)]
    docs = documents(spark, texts)
    learned = lm.learn(docs.where("doc_id % 7 != 2"), top=0)
    _, hashes, stems = lm.tokens([b"samered sameblue samegreen samewhite"], learned.vocabulary.stems)
    same = set(learned.vocabulary.look_up(hashes, stems)[0])
    held_out = [r for r in lm.score_texts(docs, learned).collect() if r.id % 7 == 2]
    assert len(same) == 4 and len({learned.model.class_of[n] for n in same}) == 1
    # by classes alone, every word is a choice of four
    assert sum(r.score for r in held_out) / sum(r.n_tokens for r in held_out) > -math.log10(4) + 0.05


def test_better_than_without_context_on_held_out_texts(spark):
    rng = random.Random(3)
    tongues = [[f"{a}{i}" for i in range(60)] for a in ("ka", "lo", "mi")]
    texts = [" ".join(rng.choices(tongue, [1 / (i + 1) for i in range(60)], k=80)) for tongue in (rng.choice(tongues) for _ in range(900))]
    docs = documents(spark, texts)
    learned = lm.learn(docs.where("doc_id % 7 != 2"))
    held_out = [r for r in lm.score_texts(docs, learned).collect() if r.id % 7 == 2]
    gain = [(r.score - r.base_score) / r.n_tokens for r in held_out]
    assert min(gain) > 0 and sum(gain) / len(gain) > 0.2


def test_empty_tables(spark):
    docs = documents(spark, ["a b", None])
    learned = lm.learn(docs.limit(0))
    assert {(r.id, r.n_tokens, r.n_known) for r in lm.score_texts(docs, learned).collect()} == {(0, 3, 0), (1, 1, 0)}
    assert lm.score_texts(docs.limit(0), learned).count() == 0
