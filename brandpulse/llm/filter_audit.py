"""What each of several filters removes, in every order in which they could run.

Filters that have run form a state, so all orders are paths through the lattice of subsets. What a
filter removes depends only on the state before it. So each edge is counted once, and serves all
orders that lead over it.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.texts import column, stored

BLANKS = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Signs of poor text: A few words, B many repeated ones, C many capitals, D markup."""
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 2,
        "D": text.rlike("[#$%&*|]"),
    }


def profiles(docs: DataFrame, failures: dict[str, Column], part: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``id``, ``part`` (null: empty), a digest of its text, and ``failed``: bit i if it fails the i-th filter."""
    failed = sum((F.when(f, F.lit(1 << i)).otherwise(0) for i, f in enumerate(failures.values())), F.lit(0))
    whole = F.coalesce(column(text).cast("string"), F.lit(""))
    return stored(docs.select(column(doc_id).alias("id"), F.coalesce(column(part).cast("string"), F.lit("")).alias("part"),
                              F.unhex(F.sha2(whole.cast("binary"), 256)).alias("digest"), failed.cast("int").alias("failed")), "profiles")


def failure_counts(profiled: DataFrame, copies: int, marks: list[str]) -> DataFrame:
    """Documents per ``part`` and set of failed filters, those with each mark also counted on their own.

    A document fails filter number ``copies`` too if another with a smaller id has its text. All
    documents are first taken for copies; the first of each text is then moved to those that are none. Rows
    that repeat an id and a text are copies but for one. A missing id comes before all others.
    """
    bit = F.lit(1 << copies)
    first = profiled.groupBy("digest").agg(F.min(F.struct("id", "part", "failed", *marks)).alias("first")).select("first.*")
    moves = F.explode(F.array(F.struct(bit.alias("more"), F.lit(-1).alias("n")), F.struct(F.lit(0).alias("more"), F.lit(1).alias("n"))))
    rows = profiled.select("part", "failed", *marks, bit.alias("more"), F.lit(1).alias("n")) \
        .unionByName(first.select("part", "failed", *marks, moves.alias("move")).select("part", "failed", *marks, "move.*"))
    return rows.groupBy("part", F.col("failed").bitwiseOR(F.col("more")).alias("failed")) \
        .agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(m), F.col("n")).otherwise(0)).alias(m) for m in marks])


def lattice(n: int) -> list[tuple[int, int, int]]:
    """Edges (state, bit of the filter that runs next, orders that lead over it)."""
    full = (1 << n) - 1
    bits = [1 << i for i in range(n)]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for b in bits:
            if not state & b:
                reaching[state | b] += reaching[state]
    for state in range(full, -1, -1):
        for b in bits:
            if state & b:
                leaving[state ^ b] += leaving[state]
    return [(s, b, reaching[s] * leaving[s | b]) for s in range(full) for b in bits if not s & b]


def edge_counts(counts: DataFrame, filters: int, marks: list[str]) -> DataFrame:
    """What happens on each edge of the lattice, for every part.

    ``kept`` after it and ``removed`` on it; ``redundant``: failing its filter, but removed before;
    ``unique_fails``: failing no other; ``<mark>_lost``: removed ones with the mark; ``shapley``: removed by the
    edge's filter in all orders together.
    """
    edges = F.array(*[F.struct(F.lit(s).alias("state"), F.lit(b).alias("bit"), F.lit(w).cast("long").alias("orders")) for s, b, w in lattice(filters)])
    failed, state, bit = F.col("failed"), F.col("edge.state"), F.col("edge.bit")
    before, now = failed.bitwiseAND(state) != 0, failed.bitwiseAND(bit) != 0

    def total(when: Column, of: str = "n") -> Column:
        return F.sum(F.when(when, F.col(of)).otherwise(0))

    found = counts.withColumn("edge", F.explode(edges)).groupBy("part", "edge").agg(
        total(~before & ~now).alias("kept"), total(~before & now).alias("removed"), total(before & now).alias("redundant"),
        total(failed == bit).alias("unique_fails"), *[total(~before & now, m).alias(f"{m}_lost") for m in marks])
    shares = found.groupBy("part", "edge.bit").agg(F.sum(F.col("removed") * F.col("edge.orders")).alias("shapley"))
    return found.select("*", "edge.*").drop("edge", "orders").join(shares, ["part", "bit"])


def audit(profiled: DataFrame, filters: str, copies: str, marks: list[str]) -> DataFrame:
    """One row per part, order of the filters and step.

    ``filters`` are the letters of the filters, as numbered in ``failed``; ``copies`` is the one that removes
    copies; ``marks`` are boolean columns (null: false). Returns part, filter_order, step (from 1) and the counts of
    :func:`edge_counts`. There are as many orders as permutations, so this is for a handful of filters.
    """
    edges = edge_counts(failure_counts(profiled, filters.index(copies), marks), len(filters), marks)
    bit = {f: 1 << i for i, f in enumerate(filters)}
    steps = [("".join(order), i + 1, sum(bit[f] for f in order[:i]), bit[f]) for order in permutations(filters) for i, f in enumerate(order)]
    table = profiled.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, bit int")
    return edges.join(F.broadcast(table), ["state", "bit"]).drop("state", "bit")
