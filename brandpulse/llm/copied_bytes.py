"""Removing strings of bytes that occur more than once in a corpus, found with suffix arrays."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.passages import least_of, runs
from brandpulse.llm.suffixes import breaks, common_with_previous, ranges, suffix_array
from brandpulse.llm.texts import OF_BYTES, OF_WORDS, OF_WORDS_TOO, column, groups, map_texts, stored, whole_groups

KEY = ["id", "copy"]
TASK_STRINGS = 8192


class Joined:
    """Several texts in one buffer, with the room from each byte to the end of its text."""

    def __init__(self, texts: list[bytes]):
        self.joined = b"\n".join(texts) + b"\n"
        self.values = np.frombuffer(self.joined, np.uint8).astype(np.uint64) + np.uint64(1)
        sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.first = np.cumsum(sizes) - sizes
        self.text_of = np.repeat(np.arange(len(texts)), sizes)
        self.room = np.repeat(self.first + sizes - 1, sizes) - np.arange(len(self.values))


def pieces(texts: list[bytes], width: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their minimiser, the least hash of their strings of ``seed`` bytes.

    Runs longer than one minimiser can serve are cut. Returns of each piece its text, place, number of windows,
    minimiser, a hash of its bytes, and whether the minimiser occurs in it more than once, without which its windows all differ.
    """
    t = Joined(texts)
    spread = width - seed
    at = np.arange(max(0, len(t.values) - seed + 1))
    seeds = OF_BYTES.spans(t.values, at, at + seed)
    least = least_of(seeds, spread + 1)
    good = np.flatnonzero(t.room[:len(least)] >= width)
    if not len(good):
        return (good,) * 6
    lo, hi = runs(good, np.concatenate(([True], least[good[1:]] != least[good[:-1]])))
    parts = (hi - lo) // (spread + 1) + 1
    starts = np.repeat(lo, parts) + (spread + 1) * ranges(np.zeros(len(lo), np.int64), parts)
    ends = np.minimum(starts + spread, np.repeat(hi, parts))
    # places of minimisers: strings that are the least of some window
    nothing = np.zeros(spread, np.uint64)
    chosen = np.flatnonzero(~least_of(~np.concatenate([nothing, least, nothing]), spread + 1) == seeds)
    a, b = np.searchsorted(chosen, starts), np.searchsorted(chosen, ends + spread, "right")
    same = seeds[chosen[ranges(a, b - a)]] == np.repeat(least[starts], b - a)
    times = np.add.reduceat(same.astype(np.int64), np.cumsum(b - a) - (b - a))
    of = t.text_of[starts]
    return of, starts - t.first[of], ends - starts + 1, least[starts], OF_WORDS.spans(t.values, starts, ends + width), times > 1


def repeated(marks: DataFrame) -> DataFrame:
    """Pieces that may hold repeated windows: those with a minimiser that is found elsewhere too.

    Of each: ``alone`` if no other piece equals it, ``stands`` for one of each kind, and ``kinds``, the number of different pieces
    with its minimiser; 0 if they need no comparison.
    """
    place = F.xxhash64(*KEY, "at")
    kinds = marks.groupBy("minimiser", "hashed").agg(F.sum("copies").alias("of_kind"), F.max("again").alias("again"), F.min(place).alias("first"))
    shared = kinds.groupBy("minimiser").agg(F.count("*").alias("kinds"), F.min("of_kind").alias("fewest"), F.max("again").alias("again"), F.sum("of_kind").alias("total")) \
        .where("total > 1 or again") \
        .select("minimiser", F.when((F.col("fewest") == 1) & ((F.col("kinds") > 1) | F.col("again")), F.col("kinds")).otherwise(0).alias("kinds"))
    return stored(marks.drop("again", "copies").join(kinds.drop("again").join(shared, "minimiser"), ["minimiser", "hashed"])
                  .withColumn("alone", F.col("of_kind") == 1).withColumn("stands", place == F.col("first")).drop("hashed", "of_kind", "first")
                  .where("not alone or kinds > 0"), "repeated-pieces")


def drop_copied_bytes(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text", width: int = 400,
                      seed: int = 200, bucket_strings: int = 256) -> DataFrame:
    """Remove each byte covered by a string of ``width`` bytes that also starts anywhere else in the corpus.

    Texts are taken as UTF-8, and strings lie within one document. They are all judged on the input;
    other places in the same document count, overlapping ones too.

    Consecutive windows with one minimiser, a string of ``seed`` bytes, travel as one piece. Equal pieces are counted first:
    those with several copies are removed as a whole, and one of them stands for all. The pieces of a minimiser then meet in a
    bucket, whose suffix array brings equal windows together. Where more than ``bucket_strings`` different pieces have
    one minimiser, they are cut anew by longer minimisers, which fewer of them share, until none are left.

    Returns the struct ``row`` with the columns of ``keep``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept`` (the other bytes; cuts may fall inside a character). A null text is empty. ``doc_id`` is an integer;
    it may be null or repeat, and each row is a document of its own.
    """
    whole = F.coalesce(column(text).cast("string"), F.lit(""))
    given = docs.select(F.struct(*[column(c) for c in keep]).alias("row"), F.coalesce(column(doc_id).cast("long"), F.lit(0)).alias("id"),
                        F.hash(whole).alias("copy"), whole.cast("binary").alias("text"))

    def marked(strings: DataFrame, seed: int, cut: bool) -> DataFrame:
        """The pieces of strings that start ``at`` a place of their document; with ``cut`` also their bytes."""
        def mark(batches):
            for batch in batches:
                for part in groups(batch, lambda b: pc.binary_length(b["string"])):
                    texts = part["string"].to_pylist()
                    of, at, n, least, hashed, again = pieces(texts, width, seed)
                    if len(of):
                        own = pa.array(of)
                        made = {"id": part["id"].take(own), "copy": part["copy"].take(own), "copies": part["copies"].take(own),
                                "at": pa.array((at + part["at"].to_numpy()[of]).astype(np.int32)), "n": pa.array(n.astype(np.int32)),
                                "minimiser": pa.array(least.view(np.int64)), "hashed": pa.array(hashed.view(np.int64)), "again": pa.array(again)}
                        if cut:
                            made["string"] = pa.array([texts[i][a:b] for i, a, b in zip(of.tolist(), at.tolist(), (at + n + width - 1).tolist())], pa.binary())
                        yield pa.RecordBatch.from_pydict(made)

        return stored(strings.mapInArrow(mark, "id long, copy int, copies int, at int, n int, minimiser long, hashed long, again boolean" + ", string binary" * cut), "pieces")

    found = repeated(marked(given.select(*KEY, F.lit(1).alias("copies"), F.lit(0).alias("at"), F.col("text").alias("string")), seed, cut=False))
    wanted = found.where("stands and kinds > 0").groupBy(*KEY).agg(F.collect_list(F.struct("at", "n", "minimiser", "kinds", "alone")).alias("runs"))

    def cut(batches):
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch["runs"]))
            for part in groups(batch, lambda b: pc.binary_length(b["text"])):
                flat, of = part["runs"].flatten(), pc.list_parent_indices(part["runs"])
                lo, n = flat.field("at").to_numpy(), flat.field("n").to_numpy()
                texts = part["text"].to_pylist()
                strings = [texts[i][s:e] for i, s, e in zip(of.to_pylist(), lo.tolist(), (lo + n + width - 1).tolist())]
                yield pa.RecordBatch.from_arrays([part["id"].take(of), part["copy"].take(of), *[flat.field(c) for c in ("at", "minimiser", "kinds", "alone")],
                                                  pa.array(strings, pa.binary())], [*KEY, "at", "minimiser", "kinds", "alone", "string"])

    def compare(batches):
        for table in whole_groups(batches, ["minimiser"]):
            for part in portions(table.combine_chunks()):
                yield from compared(part, width)

    # joined as below, with the same columns, so that texts are shuffled once
    strings = stored(given.join(wanted, KEY, "left").mapInArrow(cut, "id long, copy int, at int, minimiser long, kinds long, alone boolean, string binary"), "strings")
    spans = []
    while True:
        spans.append(found.where("not alone").select(*KEY, F.col("at").alias("lo"), (F.col("at") + F.col("n") + width - 1).alias("hi")))
        few = strings.where(F.col("kinds") <= bucket_strings)
        tasks = few.count() // TASK_STRINGS + 1
        spans.append(stored(few.repartition(tasks, "minimiser").sortWithinPartitions("minimiser").mapInArrow(compare, "id long, copy int, lo int, hi int"), "compared"))
        many = strings.where(F.col("kinds") > bucket_strings)
        if many.isEmpty():
            break
        seed = (seed + width + 1) // 2
        found = repeated(marked(many.select(*KEY, F.when(F.col("alone"), 1).otherwise(2).alias("copies"), "at", "string"), seed, cut=True))
        strings = found.where("stands and kinds > 0").select(*strings.columns)
    spans = reduce(DataFrame.union, spans).groupBy(*KEY).agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))

    def work(texts, batch):
        removed, count, kept = [], [], []
        for t, own in zip(texts, batch["spans"]):
            if not own.is_valid:
                removed.append(0), count.append(0), kept.append(t)
                continue
            change = np.zeros(len(t) + 1, np.int32)
            np.add.at(change, own.values.field("lo").to_numpy(), 1)
            np.add.at(change, own.values.field("hi").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            removed.append(int(gone.sum()))
            count.append(int(gone[0]) + int((gone[1:] > gone[:-1]).sum()))
            kept.append(np.frombuffer(t, np.uint8)[~gone].tobytes())
        return {"n_bytes": pa.array(map(len, texts), pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(count, pa.int64()), "kept": pa.array(kept, pa.binary())}

    out = map_texts(given.join(spans, KEY, "left"), ["row"], "text", work, "n_bytes long, n_removed long, n_spans long, kept binary", {"spans": F.col("spans")})
    return out.withColumn("row", F.col("row.row"))


def portions(table: pa.Table, size: int = 1 << 19):
    """Parts of a table with about ``size`` bytes of strings, each with all strings of its minimisers."""
    buckets = breaks(table["minimiser"].to_numpy())
    upto = np.cumsum(pc.binary_length(table["string"]).to_numpy())[np.append(buckets[1:], table.num_rows) - 1]
    at = np.append(buckets[np.concatenate(([0], np.flatnonzero(np.diff(upto // size)) + 1))], table.num_rows)
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
        yield table.slice(lo, hi - lo).combine_chunks()


def compared(table: pa.Table, width: int):
    """Spans whose windows occur more than once under their minimiser, for pieces that are alone of their kind."""
    strings = table["string"].to_pylist()
    buckets = breaks(table["minimiser"].to_numpy())
    t = Joined(strings)
    # every string ends with a symbol of its own, the last of a bucket with the least
    in_bucket = np.diff(np.append(buckets, len(strings)))
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    symbols = t.values.astype(np.int64) + int(in_bucket.max())
    symbols[ends] = np.repeat(in_bucket, in_bucket) - 1 - ranges(np.zeros(len(buckets), np.int64), in_bucket)
    first = np.append(t.first[buckets], len(symbols))
    order = suffix_array(symbols, first)
    shared = common_with_previous(symbols, order)[order]
    shared[first[:-1]] = 0
    sizes = np.diff(np.append(np.flatnonzero(shared < width), len(order)))
    repeated = np.empty(len(order), bool)
    repeated[order] = np.repeat(sizes > 1, sizes)
    hit = np.flatnonzero(repeated & table["alone"].to_numpy()[t.text_of])
    if len(hit):
        of = t.text_of[hit]
        lo, hi = runs(hit, np.concatenate(([True], of[1:] != of[:-1])))
        of = t.text_of[lo]
        place = table["at"].to_numpy()[of] - t.first[of]
        yield pa.RecordBatch.from_pydict({**{k: pa.array(table[k].to_numpy()[of]) for k in KEY}, "lo": pa.array((lo + place).astype(np.int32)),
                                          "hi": pa.array((hi + place + width).astype(np.int32))})
