"""Removing passages that occur in more than one document, down to the word."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.llm.texts import (NOT_BLANK, OF_WORDS_TOO, Words, column, groups, map_texts, mixed, stored,
                                  whole_groups, windows)


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.concatenate([values, np.full(-len(values) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def runs(at: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers, with more breaks where ``new`` is true."""
    first = np.concatenate(([True], (np.diff(at) != 1) | new[1:]))[:len(at)]
    return at[first], at[np.concatenate((first[1:], [True]))[:len(at)]]


def drop_repeats(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text", width: int = 50,
                 seed: int = 12, bucket_bytes: int = 1 << 21, longest: int = 4096) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller id.

    A window is ``width`` consecutive words of one document; words are runs without blanks. All
    windows are judged on the input.

    A window's minimiser is the least hash of its runs of ``seed`` words; equal windows have equal
    ones. Consecutive windows that share theirs travel as one string to the bucket of that
    minimiser, where sorting brings equal windows together. Only minimisers that occur in
    several documents have a bucket. Those with more than ``bucket_bytes`` of strings are dealt over
    several buckets; from these, the first documents of each window meet once more. A string has
    ``longest`` windows at most, so texts that repeat one word are spread as well.

    ``doc_id`` is an integer. Returns the struct ``row`` with the columns of ``keep``, ``n_words``,
    ``n_removed`` and ``kept_text`` (the other words, joined by one space). A null or empty text has
    no words. A document without an id is left as it is. Rows with the same id are judged each by
    its own text, and take nothing from one another.
    """
    given = docs.select(F.struct(*[column(c) for c in keep]).alias("row"), column(doc_id).cast("long").alias("id"), F.xxhash64(column(text)).alias("of"),
                        column(text).cast("string").cast("binary").alias("text"))

    def mark(batches):
        for batch in batches:
            for part in groups(batch, lambda b: pc.binary_length(b["text"])):
                words = Words([t or b"" for t in part["text"].to_pylist()], NOT_BLANK)
                least = least_of(windows(words.hashes(), seed), width - seed + 1)
                at = np.flatnonzero(words.room()[:len(least)] >= width)
                if len(at):
                    of = words.text_of()
                    cuts = (at - words.first[of[at]]) % longest == 0
                    cuts[1:] |= least[at[1:]] != least[at[:-1]]
                    first, last = runs(at, cuts)
                    of = of[first]
                    yield pa.RecordBatch.from_arrays(
                        [part["id"].take(pa.array(of)), part["of"].take(pa.array(of)), pa.array(least[first].view(np.int64)),
                         pa.array((first - words.first[of]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32)),
                         pa.array(words.ends[last + width - 1] - words.starts[first])],
                        ["id", "of", "minimiser", "at", "n", "bytes"])

    marks = stored(given.where("id is not null").select("id", "of", "text")
                   .mapInArrow(mark, "id long, of long, minimiser long, at int, n int, bytes long"), "minimisers")
    several = marks.groupBy("minimiser").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.sum("bytes").alias("bytes")) \
        .where("a < b").select("minimiser", F.ceil(F.col("bytes") / bucket_bytes).cast("int").alias("buckets"))
    # sets, as each row of a text given several times would list the same
    wanted = marks.drop("bytes").join(several, "minimiser").groupBy("id", "of").agg(F.collect_set(F.struct("minimiser", "at", "n", "buckets")).alias("runs"))

    def cut(batches):
        for batch in batches:
            for part in groups(batch, lambda b: pc.binary_length(b["text"])):
                part = part.filter(pc.is_valid(part["runs"]))
                if not part.num_rows:
                    continue
                words = Words(part["text"].to_pylist(), NOT_BLANK)
                flat, of = part["runs"].flatten(), pc.list_parent_indices(part["runs"]).to_numpy()
                at = flat.field("at").to_numpy().astype(np.int64)
                lo = words.first[of] + at
                hi = lo + flat.field("n").to_numpy() + width - 2
                strings = [words.joined[s:e] for s, e in zip(words.starts[lo].tolist(), words.ends[hi].tolist())]
                yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(of)), part["of"].take(pa.array(of)), flat.field("minimiser"), flat.field("at"), flat.field("buckets"),
                                                  pa.array(strings, pa.binary())], ["id", "of", "minimiser", "at", "buckets", "words"])

    # joined as below, with the same columns, so that texts are shuffled once
    packed = given.join(wanted, ["id", "of"], "left") \
        .mapInArrow(cut, "id long, of long, minimiser long, at int, buckets int, words binary") \
        .withColumn("bucket", F.pmod(F.xxhash64("id", "at"), F.col("buckets")).cast("int"))

    def compare(batches):
        for table in whole_groups(batches, ["minimiser", "bucket"]):
            yield from compared(table.combine_chunks(), width)

    keys = ["minimiser", "bucket"]
    judged = packed.repartition(*keys).sortWithinPartitions(*keys) \
        .mapInArrow(compare, "id long, of long, lo int, hi int, a long, b long")
    same = Window.partitionBy("a", "b")
    firsts = judged.where("a is not null").withColumn("first", F.min("id").over(same)).where("id > first")
    spans = judged.where("a is null").select("id", "of", "lo", "hi").union(firsts.select("id", "of", "lo", "hi")) \
        .groupBy("id", "of").agg(F.collect_set(F.struct("lo", "hi")).alias("spans"))

    def work(texts, batch):
        n, removed, kept = [], [], []
        for t, found in zip(texts, batch["spans"]):
            words = t.split()
            gone = np.zeros(len(words) + 1, np.int64)
            if found.is_valid:
                np.add.at(gone, found.values.field("lo").to_numpy(), 1)
                np.add.at(gone, found.values.field("hi").to_numpy(), -1)
            stays = np.cumsum(gone[:-1]) == 0
            n.append(len(words))
            removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(compress(words, stays.tolist()) if removed[-1] else words))
        return {"n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}

    out = map_texts(given.join(spans, ["id", "of"], "left"), ["row"], "text", work, "n_words long, n_removed long, kept_text string", {"spans": F.col("spans")})
    return out.withColumn("row", F.col("row.row"))


def compared(table: pa.Table, width: int):
    """Spans of words whose windows a smaller document of the bucket has too.

    Where a minimiser has several buckets, also each window of the first document that has it, with
    the window's hashes ``a`` and ``b``; equal windows in a row are one span.
    """
    words = Words(table["words"].to_pylist(), NOT_BLANK)
    hashes, of = words.hashes(), words.text_of()
    at = np.flatnonzero(words.room() >= width)
    of = of[at]
    a, b = windows(hashes, width)[at], windows(hashes, width, OF_WORDS_TOO)[at]
    ids, buckets = table["id"].to_numpy()[of], table["buckets"].to_numpy()[of]
    a = a ^ mixed(table["bucket"].to_numpy()[of].astype(np.uint64))
    order = np.lexsort((ids, b, a))
    new = np.concatenate(([True], (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])))[:len(order)]
    first = np.empty(len(order), ids.dtype)
    first[order] = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    place = at - words.first[of] + table["at"].to_numpy()[of]  # of a window in its document
    for chosen, hashed in ((ids > first, False), ((ids == first) & (buckets > 1), True)):
        rows = np.flatnonzero(chosen)
        if not len(rows):
            continue
        cuts = np.concatenate(([True], of[rows[1:]] != of[rows[:-1]]))
        if hashed:
            a = a ^ mixed(table["bucket"].to_numpy()[of].astype(np.uint64))
            cuts[1:] |= (a[rows[1:]] != a[rows[:-1]]) | (b[rows[1:]] != b[rows[:-1]])
        lo, hi = runs(rows, cuts)
        none = pa.nulls(len(lo), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[lo]), pa.array(table["of"].to_numpy()[of[lo]]), pa.array(place[lo].astype(np.int32)), pa.array((place[hi] + width).astype(np.int32)),
             pa.array(a[lo].view(np.int64)) if hashed else none, pa.array(b[lo].view(np.int64)) if hashed else none], ["id", "of", "lo", "hi", "a", "b"])
