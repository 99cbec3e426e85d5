"""A hash tree over a dataset: one root for all documents, and a proof for each that it is among them.

Each group of documents has a tree, and the roots of the groups have one more above them. Runs of
``RUN`` neighbours hash to their parent. A block of ``BLOCK`` neighbours keeps each of its levels as
one string of digests of equal width, so parents and siblings are substrings at known places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.texts import column, stored
from brandpulse.operators.ranks import number_rows

RUN = 16
BLOCK = RUN * RUN
DIGITS = 64
SHARES = 64
PATH = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf(*fields: Column) -> Column:
    """The digest of some values: of each its length in bytes, a colon and the value, or - for none."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(path: Column, start: Column) -> Column:
    """The root that a leaf's digest leads to, given the siblings on its way up."""
    return F.aggregate(path, start, lambda below, s: digest(F.concat(s.left, below, s.right)))


def siblings(path: Column) -> Column:
    """All digests that a proof needs beside the leaf's own, level by level."""
    return F.array_join(F.transform(path, lambda s: F.concat(s.left, s.right)), "")


def cut(level: Column, first: Column, n: Column | int) -> Column:
    """``n`` digests of a level from a place on, fewer at its end."""
    return F.substring(level, (first * DIGITS + 1).cast("int"), (F.lit(n) * DIGITS).cast("int"))


def parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (DIGITS * RUN)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(cut(level, i * RUN, RUN), 256)), "").cast("binary")


def beside(level: Column, at: Column) -> Column:
    """The other digests of a run, before and after one of them."""
    place = F.pmod(at, F.lit(RUN))
    return F.struct(cut(level, at - place, place).cast("string").alias("left"), cut(level, at + 1, RUN - 1 - place).cast("string").alias("right"))


def grow(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of all trees, lowest first, until each tree has one. ``nodes`` has tree, place, n (of the tree), digest and row."""
    layers, most = [], nodes.agg(F.max("n")).first()[0] or 0
    while True:
        blocks = nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")) \
            .agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes")) \
            .withColumn("level", F.array_join("nodes.digest", "").cast("binary")) \
            .withColumn("above", F.when(F.col("n") > 1, parents(F.col("level")))) \
            .withColumn("top", F.when(F.col("n") > RUN, parents(F.col("above"))).otherwise(F.coalesce("above", "level")).cast("string"))
        layers.append(stored(blocks, "hash-tree"))
        if most <= BLOCK:
            return layers
        most = -(-most // BLOCK)
        nodes = layers[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("digest"), F.lit(0).alias("row"))


def descend(layers: list[DataFrame], known: DataFrame) -> DataFrame:
    """Each leaf's row, digest and path. ``known`` has tree, what its leaves are to know, and the path above the tree."""
    at = known.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(layers):
        def on_path(node: Column, i: Column) -> Column:
            lower = F.when(F.col("n") > 1, F.array(beside(F.col("level"), i))).otherwise(F.array().cast(PATH))
            upper = F.when(F.col("n") > RUN, F.array(beside(F.col("above"), F.floor(i / RUN).cast("int")))).otherwise(F.array().cast(PATH))
            return F.struct(node.place.alias("block"), node.digest.alias("digest"), node.row.alias("row"), F.concat(lower, upper, F.col("path")).alias("path"))
        at = blocks.join(at, ["tree", "block"]).select("tree", "known", F.inline(F.transform("nodes", on_path)))
    return at


def seal(docs: DataFrame, fields: list[str], keep: dict[str, Column], group: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Every document's place in the hash tree of the dataset.

    A leaf is the digest of a document's ``fields``. Leaves ascend by ``doc_id`` within their ``group``,
    those without id first; rows with one id by digest. While several nodes remain, each run of 16
    becomes one. The groups' roots, ordered by group with null first, lead to the root in the same way.

    Returns ``row`` (a struct of the columns given as ``keep``), ``leaf``, ``subroot``, ``root`` and ``path``
    (the siblings before and after on each level up to the root, for :func:`fold`). Every row has its own
    leaf, repeated ones too. No documents give no rows.
    """
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), column(group).cast("string")), F.lit("")).alias("tree"), column(doc_id).alias("id"),
                         leaf(*[column(f) for f in fields]).alias("digest"), F.struct(*[c.alias(n) for n, c in keep.items()]).alias("row"))
    numbered = number_rows(stored(leaves, "leaves"), ["tree", "id", "digest"], "number")
    # a group may hold most rows, so each group's line is repeated for as many shares of them
    share = F.sequence(F.lit(0), F.lit(SHARES - 1))
    trees = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("n")).withColumn("share", F.explode(share))
    dealt = numbered.withColumn("share", F.pmod("number", F.lit(SHARES)).cast("int"))
    layers = grow(dealt.join(trees, ["tree", "share"]).select("tree", (F.col("number") - F.col("first")).alias("place"), "n", "digest", "row"))

    tops = number_rows(layers[-1].select("tree", F.col("top").alias("digest")), ["tree"], "number")
    n = tops.count()
    roots = grow(tops.select(F.lit("").alias("tree"), (F.col("number") - 1).alias("place"), F.lit(n).cast("long").alias("n"), "digest", F.col("tree").alias("row")))
    nothing_above = roots[-1].select("tree", F.col("top").alias("known"), F.array().cast(PATH).alias("path"))
    groups = descend(roots, nothing_above).select(F.col("row").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("known").alias("root")).alias("known"), "path")
    return descend(layers, groups).select("row", F.col("digest").alias("leaf"), "known.subroot", "known.root", "path")
