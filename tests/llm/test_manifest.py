"""Hash trees of made-up documents against a tree built row by row."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brandpulse.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root, and each leaf's siblings as (before, after) pairs."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            lo = i - i % 16
            paths[leaf].append(("".join(nodes[lo:i]), "".join(nodes[i + 1:lo + 16])))
            at[leaf] = i // 16
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    coded = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, source, text in rows:
        groups[source].append((i is not None, i or 0, sha(coded(i) + coded(source) + coded(text))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for _, _, leaf in sorted(groups[s])]) for s in names]
    root, above = tree([t for t, _ in trees])
    out = []
    for s, (subroot, paths), up in zip(names, trees, above):
        for (has, i, leaf), path in zip(sorted(groups[s]), paths):
            out.append((i if has else None, leaf, subroot, root, tuple(path + up)))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, "b": 2}, {None: 17, "": 16, "é": 5, "z": 300, "Z": 256},
                                   {"big": 4400, "x": 257} | {f"s{i}": 1 for i in range(20)}])
def test_same_as_row_by_row(spark, sizes):
    rows = [(i * 7919 % 1_000_003, s, None if i % 11 == 0 else f"text é {i}") for s, n in sizes.items() for i in range(n)]
    rows += [rows[0], (None, next(iter(sizes)), "no id"), (rows[0][0], rows[0][1], "another text, same id")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, path string, tree int").repartition(5)
    sealed = manifest.seal(docs, ["doc_id", "source", "text"], {"doc_id": F.col("doc_id")})
    folded = manifest.fold(F.col("path"), F.col("leaf"))
    got = sealed.select("row.doc_id", "leaf", "subroot", "root", "path", folded.alias("folded")).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    assert sorted([(*r[:4], tuple(map(tuple, r.path))) for r in got], key=key) == sorted(expected(rows), key=key)
    assert all(r.folded == r.root for r in got)


def test_changed_leaf_leads_elsewhere_and_no_rows(spark):
    docs = spark.createDataFrame([(i, "s", f"t{i}") for i in range(40)], "doc_id long, source string, text string")
    sealed = manifest.seal(docs, ["text"], {"other": manifest.leaf(F.lit("changed"))})
    assert sealed.where(manifest.fold(F.col("path"), F.col("row.other")) == F.col("root")).count() == 0
    assert manifest.seal(docs.limit(0), ["text"], {"id": F.col("doc_id")}).count() == 0
