"""Removing lines that many documents share: menus, notices, footers."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.texts import BLANKS, column, map_texts, mixed, stored, whole_groups

LEAST = -(1 << 63)


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: levels of bits, each with running counts.

    A key's place is the number of set bits before its own. A level holds the keys that fell on a
    bit alone; the others go on to the next. About four bits a key.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, total = [], 0
        while len(keys):
            n = 2 * len(keys) // 64 + 1
            at = self.place(keys, len(self.levels), n)
            alone = np.bincount(at, minlength=n * 64) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(words).astype(np.int64)
            self.levels.append((words, total + np.cumsum(counts) - counts))
            total += int(counts.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def place(keys: np.ndarray, level: int, n: int) -> np.ndarray:
        return (mixed(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(n * 64)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place; -1 or any place for keys that were not given."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (words, before) in enumerate(self.levels):
            at = self.place(keys[left], level, len(words))
            word, bit = words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            here = (word & bit) != 0
            out[left[here]] = before[at[here] >> 6] + np.bitwise_count(word[here] & (bit[here] - np.uint64(1)))
            left = left[~here]
        return out


class Shard:
    """Fingerprint, count and last document of each line of a shard, by perfect hash."""

    def __init__(self, key, mark, n_docs, last):
        key = key.view(np.uint64)
        _, one = np.unique(key, return_index=True)  # two lines of one key: kept aside
        self.aside = {(int(key[i]), int(mark[i])): (int(n_docs[i]), int(last[i])) for i in np.setdiff1d(np.arange(len(key)), one)}
        self.hash = PerfectHash(key[one])
        at = np.argsort(self.hash.find(key[one]))
        self.marks, self.counts, self.last = mark[one][at], np.minimum(n_docs[one][at], (1 << 32) - 1).astype(np.uint32), last[one][at]

    def find(self, key: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many documents hold each line, 0 if it is not in the shard, and the last of them."""
        at = self.hash.find(key)
        known = (at >= 0) & (self.marks[at] == mark) if len(self.marks) else np.zeros(len(key), bool)
        counts, last = np.where(known, self.counts[at] if known.any() else 0, 0).astype(np.int64), np.where(known, self.last[at] if known.any() else 0, 0)
        if self.aside:
            for i, pair in enumerate(zip(key.tolist(), mark.tolist())):
                if pair in self.aside:
                    counts[i], last[i] = self.aside[pair]
        return counts, last


def line_keys(text: bytes, min_chars: int) -> tuple[list[bytes], list[int], np.ndarray, np.ndarray]:
    """The lines, the numbers of those long enough, and two 64-bit halves of their keys' hashes."""
    lines = text.split(b"\n")
    at, halves = [], []
    for i, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip(BLANKS)
            if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars):
                at.append(i)
                halves.append(xxhash.xxh3_128_digest(key.lower()))
    pairs = np.frombuffer(b"".join(halves), np.int64).reshape(-1, 2)
    return lines, at, pairs[:, 0], pairs[:, 1]


def shared_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int, min_docs: int) -> DataFrame:
    """Hash halves ``key`` and ``mark``, ``n_docs`` and ``last`` (largest id) of lines in ``min_docs`` documents or more."""

    def count(batches):
        for batch in batches:
            keys, marks, ids = [], [], []
            for i, t in zip(batch["id"].fill_null(LEAST).to_pylist(), batch["text"].to_pylist()):
                _, at, key, mark = line_keys(t or b"", min_chars)
                if at:
                    pairs = np.unique(np.stack([key, mark], 1), axis=0) if len(at) > 1 else np.stack([key, mark], 1)
                    keys.append(pairs[:, 0])
                    marks.append(pairs[:, 1])
                    ids.append(np.full(len(pairs), i))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, marks, ids)], ["key", "mark", "id"])

    lines = docs.select(column(doc_id).cast("long").alias("id"), column(text).cast("string").cast("binary").alias("text")) \
        .mapInArrow(count, "key long, mark long, id long")
    return lines.groupBy("key", "mark").agg(F.count("*").alias("n_docs"), F.max("id").alias("last")).where(F.col("n_docs") >= min_docs)


def drop_shared_lines(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text", min_chars: int = 40,
                      min_docs: int = 5, shard_lines: int = 1 << 18, max_lines: int = 8 << 20, probes: int = 1 << 22) -> DataFrame:
    """Remove lines found in many documents from all of them but the one with the largest id.

    Lines are split at line feeds and compared without blanks at their ends and with A-Z as a-z.
    Only lines of ``min_chars`` characters or more that ``min_docs`` documents hold are removed.
    Their counts are kept in shards of about ``shard_lines`` lines, each a perfect hash with
    arrays of fingerprints, counts and last documents, which documents look up. Every task holds
    all shards of up to ``max_lines`` shared lines (some 25 bytes each). If there are more, the
    shards are stored, and the hashes of documents' lines go to tasks that open one shard at a time;
    a shard whose lines are held more than ``probes`` times gets several copies, so that a line that
    most documents have keeps no task busy alone.

    ``doc_id`` is an integer. Rows that share an id count as several documents, and a line stays in
    all rows of its largest id. Returns the struct ``row`` with the
    columns of ``keep``, ``n_lines``, ``n_dropped``, ``most_docs`` (the largest number of
    documents that a dropped line was in) and ``kept_text``. A null or empty text is one empty
    line. A null id counts as the smallest one.
    """
    table = shared_lines(docs, doc_id, text, min_chars, min_docs).checkpoint()
    n = table.count()
    ids = {"id": column(doc_id).cast("long")}
    schema = "n_lines long, n_dropped long, most_docs long, kept_text string"
    shards = max(1, -(-n // shard_lines))

    def build(batches):
        for t in whole_groups(batches, ["shard"]):
            made = Shard(*[t[c].to_numpy() for c in ("key", "mark", "n_docs", "last")])
            yield pa.RecordBatch.from_arrays([t["shard"][:1].combine_chunks(), pa.array([int(t["n_docs"].to_numpy().sum())]),
                                              pa.array([pickle.dumps(made)], pa.binary())], ["shard", "held", "made"])

    made = table.withColumn("shard", F.pmod(F.col("mark"), F.lit(shards))).repartition(shards, "shard").sortWithinPartitions("shard") \
        .mapInArrow(build, "shard long, held long, made binary")
    if n > max_lines:
        return drop_by_shard(docs, stored(made, "line-shards"), shards, keep, doc_id, text, min_chars, schema, probes)
    held = docs.sparkSession.sparkContext.broadcast({r.shard: pickle.loads(r.made) for r in made.toLocalIterator()})

    def work(texts, batch):
        split = [line_keys(t, min_chars) for t in texts]
        key, mark = (np.concatenate([s[k] for s in split]) for k in (2, 3))
        own = np.repeat(np.asarray(batch["id"].fill_null(LEAST)), [len(s[1]) for s in split])
        counts, last = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
        of_shard = mark % shards
        for k, shard in held.value.items():
            at = np.flatnonzero(of_shard == k)
            counts[at], last[at] = shard.find(key[at].view(np.uint64), mark[at])
        return kept(split, np.where(last != own, counts, 0))

    return map_texts(docs, keep, text, work, schema, ids)


def kept(split: list, counts: np.ndarray) -> dict[str, pa.Array]:
    """Result columns, from the split texts and the counts (0: stays) of all their lines with keys."""
    texts, dropped, most, start = [], [], [], 0
    for lines, at, _, _ in split:
        own = counts[start:start + len(at)]
        start += len(at)
        gone = {at[i] for i in np.flatnonzero(own)}
        texts.append(b"\n".join([x for i, x in enumerate(lines) if i not in gone] if gone else lines))
        dropped.append(len(gone))
        most.append(int(own.max(initial=0)))
    return {"n_lines": pa.array([len(s[0]) for s in split]), "n_dropped": pa.array(dropped), "most_docs": pa.array(most),
            "kept_text": pa.array(texts, pa.binary()).cast(pa.string())}


def drop_by_shard(docs: DataFrame, made: DataFrame, shards: int, keep: list[str], doc_id: str, text: str, min_chars: int, schema: str,
                  probes: int) -> DataFrame:
    """The same result, with the hashes of documents' lines sent to the stored shards."""

    def each(texts, batch):
        split = [line_keys(t, min_chars) for t in texts]
        pairs = [[{"key": k, "mark": m} for k, m in zip(s[2].tolist(), s[3].tolist())] for s in split]
        return {"lines": pa.array(pairs, pa.list_(pa.struct([("key", pa.int64()), ("mark", pa.int64())])))}

    def look_up(batches):
        shard = None
        for batch in batches:
            opened = np.flatnonzero(batch["made"].is_valid().to_numpy(zero_copy_only=False)).tolist()
            for lo, hi in zip([0, *opened], [*opened, batch.num_rows]):
                if lo < hi and batch["made"][lo].is_valid:
                    shard = pickle.loads(batch["made"][lo].as_py())
                    lo += 1
                if lo < hi:
                    part = batch.slice(lo, hi - lo)
                    counts, last = shard.find(part["key"].to_numpy().view(np.uint64), part["mark"].to_numpy())
                    gone = pa.array((counts > 0) & (last != part["id"].to_numpy()))
                    yield pa.RecordBatch.from_arrays([*(part[c].filter(gone) for c in ("id", "key", "mark")), pa.array(counts).filter(gone)],
                                                     ["id", "key", "mark", "n_docs"])

    copies = (F.col("held") / probes).cast("int") + 1
    sizes = F.broadcast(made.select("shard", copies.alias("copies")))  # one small row for each shard
    lines = map_texts(docs, [doc_id], text, each, "lines array<struct<key: long, mark: long>>") \
        .select(F.coalesce(column("row")[doc_id].cast("long"), F.lit(LEAST)).alias("id"), F.explode(F.array_distinct("lines")).alias("x")) \
        .select("id", "x.*").withColumn("shard", F.pmod(F.col("mark"), F.lit(shards))).join(sizes, "shard") \
        .select("shard", F.pmod(F.xxhash64("id"), F.col("copies")).cast("int").alias("copy"), F.lit(None).cast("binary").alias("made"), "id", "key", "mark")
    none = F.lit(None).cast("long")
    opening = made.select("shard", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"), "made", none.alias("id"), none.alias("key"), none.alias("mark"))
    gone = opening.union(lines).repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("made").isNull()) \
        .mapInArrow(look_up, "id long, key long, mark long, n_docs long") \
        .groupBy("id").agg(F.collect_set(F.struct("key", "mark", "n_docs")).alias("gone"))
    both = docs.select(F.struct(*[column(c) for c in keep]).alias("row"), column(text).alias("text"),
                       F.coalesce(column(doc_id).cast("long"), F.lit(LEAST)).alias("id")).join(gone, "id", "left")

    def work(texts, batch):
        split, counts = [line_keys(t, min_chars) for t in texts], []
        for (_, _, key, mark), gone in zip(split, batch["gone"].to_pylist()):
            known = {(g["key"], g["mark"]): g["n_docs"] for g in gone or ()}
            counts += [known.get(pair, 0) for pair in zip(key.tolist(), mark.tolist())]
        return kept(split, np.array(counts, np.int64))

    out = map_texts(both, ["row"], "text", work, schema, {"gone": F.col("gone")})
    return out.withColumn("row", F.col("row.row"))
