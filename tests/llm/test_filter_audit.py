"""Filters in all their orders, against running each order over made-up documents."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from brandpulse.llm import filter_audit


def ran(rows, order):
    """Counts per part and step, from applying the filters one after another. Rows: part, failed letters, good."""
    out = {}
    for part in {r[0] for r in rows}:
        own = left = [r for r in rows if r[0] == part]
        for step, f in enumerate(order, 1):
            removed = [r for r in left if f in r[1]]
            left = [r for r in left if f not in r[1]]
            failing = [r for r in own if f in r[1]]
            out[part, order, step] = (len(left), len(removed), len(failing) - len(removed), sum(r[1] == {f} for r in own), sum(r[2] for r in removed))
    return out


def test_same_as_running_every_order(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "A" * 30 + " b", "word " * 250, " ".join(f"w{i}" for i in range(200)), " ".join(f"w{i}" for i in range(199)),
             " ".join(f"w{i % 100}" for i in range(200)), " ".join(f"w{i % 99}" for i in range(200)), "Ab cd " * 8 + "c" * 52, "é|" * 50, "x\x0by\x0cz\x1cé"]
    rows = [(i * 3, rng.choice(["a", "b", None, ""]), rng.choice(texts), rng.choice([True, False, None])) for i in range(90)]

    def failed(i, text):
        text = text or ""
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
        out = {"A"} if len(words) < 200 else set()
        out |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        out |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text) else set()
        out |= {"D"} if set(text) & set("#$%&*|") else set()
        return out | ({"E"} if any((t or "") == text and j < i for j, _, t, _ in rows) else set())

    made = [(source or "", failed(i, text), bool(good)) for i, source, text, good in rows]
    docs = spark.createDataFrame([(*r[:3], "x") for r in rows], "doc_id long, source string, text string, part string").repartition(4)
    marks = spark.createDataFrame([(r[0], r[3]) for r in rows], "id long, good boolean")
    profiled = filter_audit.profiles(docs, filter_audit.text_failures(F.coalesce("text", F.lit("")))).join(marks, "id", "left")
    got = filter_audit.audit(profiled, "ABCDE", "E", ["good"]).collect()
    want, shapley = {}, {}
    for order in permutations("ABCDE"):
        steps = ran(made, "".join(order))
        want |= steps
        for (part, o, step), counts in steps.items():
            shapley[part, o[step - 1]] = shapley.get((part, o[step - 1]), 0) + counts[1]
    assert len(got) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost) for r in got} == want
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in got)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "same"), (1, "a", "same"), (None, "b", "same")], "doc_id long, source string, text string")
    profiled = filter_audit.profiles(docs, {})
    counts = {(r.part, r.failed): r.n for r in filter_audit.failure_counts(profiled, 0, []).collect() if r.n}
    assert counts == {("a", 1): 2, ("b", 0): 1}
    assert filter_audit.audit(profiled.limit(0), "A", "A", []).count() == 0


def test_orders_over_edges():
    edges = filter_audit.lattice(5)
    assert len(edges) == 80 and sum(w for s, _, w in edges if s == 0) == 120 == sum(w for s, b, w in edges if s | b == 31)
