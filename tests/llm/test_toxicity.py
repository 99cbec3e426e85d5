"""Toxicity scores on texts made up for the tests, whose labels follow from a few words."""

import math
import random
from collections import Counter

import numpy as np
from texts_made import documents

from brandpulse.llm import toxicity


def labelled(spark, n=400, seed=2):
    rng = random.Random(seed)
    plain, bad = [f"word{i}x" for i in range(300)], ["nasty", "Vile", "awful", "hörrid"]
    rows = []
    for i in range(n):
        words = [rng.choice(plain) for _ in range(rng.randrange(5, 60))]
        if i % 4 == 0:
            words += rng.choices(bad, k=4)
            rng.shuffle(words)
        rows.append((" ".join(words), int(i % 4 == 0)))
    docs = documents(spark, [t for t, _ in rows] + [None, "", "nasty " * 100_000])
    labels = spark.createDataFrame([(i, y, "x") for i, (_, y) in enumerate(rows)] + [(None, 1, "x"), (3, None, "x"), (99999, 1, "x")], "doc_id long, toxic int, text string")
    return docs, labels, [y for _, y in rows]


def test_held_out_documents(spark):
    docs, labels, truth = labelled(spark)
    examples = toxicity.learn(docs, labels.where("doc_id % 3 != 1"))
    scores = {r.row.doc_id: r.score for r in toxicity.score_toxicity(docs, examples, ["doc_id", "id"]).collect()}
    assert len(scores) == len(truth) + 3 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == truth[i] for i in range(1, len(truth), 3))
    assert scores[len(truth)] < 0.1 and scores[len(truth) + 1] < 0.1 and scores[len(truth) + 2] > 0.7


def test_nearest_is_exact(spark):
    """Cosines of whole texts, computed term by term."""
    docs, labels, _ = labelled(spark, 300)
    examples = toxicity.learn(docs, labels, k=9)
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    has = {i: Counter(toxicity.terms([t])[0].tolist()) for i, t in texts.items()}
    rarity = lambda term: math.log((1 + len(texts)) / (1 + sum(term in h for h in has.values()))) + 1
    value = dict(zip(examples.known.tolist(), examples.value.tolist()))
    assert set(value) == {term for i in examples.ids.tolist() for term in has[i]}
    assert all(v >= toxicity.FLOOR * rarity(term) - 1e-9 for term, v in list(value.items())[::25])

    def vector(i):
        made = {term: math.log1p(n) * value[term] for term, n in has[i].items() if term in value}
        length = math.sqrt(sum(w * w for w in made.values())) or 1
        return {term: w / length for term, w in made.items()}

    known = [vector(i) for i in examples.ids.tolist()]
    asked = list(texts)[::7] + [300, 301, 302]
    cosines, at = examples.nearest([texts[i] for i in asked])
    for i, own, places in zip(asked, cosines, at):
        mine = vector(i)
        every = [sum(w * other.get(term, 0) for term, w in mine.items()) for other in known]
        assert np.allclose(own, sorted(every, reverse=True)[:9], atol=1e-5)
        assert all(abs(every[p] - c) < 1e-5 for p, c in zip(places, own) if p >= 0)


def test_without_examples(spark):
    docs, labels, _ = labelled(spark, 8)
    examples = toxicity.learn(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, examples, ["doc_id"]).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), examples, ["doc_id"]).count() == 0
