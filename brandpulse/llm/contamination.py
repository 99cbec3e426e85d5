"""Finding and removing test items that leaked into training documents."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.texts import OF_WORDS, OF_WORDS_TOO, WORD_LIKE, Words, map_texts, windows


#: About what a word of an item takes in a set: its window's hash and place, its item and its own span.
WORD_BYTES = 48


class Grams:
    """The word windows of test items, in arrays.

    For each length, ``sets`` holds the windows' hashes in order, a place in ``joined`` where each
    stands, and the numbers of the items that have it. Windows of two items are taken as equal by
    128 bits of hash; those of documents are compared with the text.
    """

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        self.ids = sorted({item for item, _ in items})
        number = {item: i for i, item in enumerate(self.ids)}
        words = Words([text.lower() for _, text in items], WORD_LIKE)
        self.joined, self.starts, self.ends, self.sets = words.joined, words.starts, words.ends, {}
        of, room = words.text_of(), words.room()
        length = np.minimum(width, np.diff(words.first))[of]
        at = np.flatnonzero(room >= length)
        length, item = length[at], np.array([number[item] for item, _ in items], np.int32)[of[at]]
        hashes = words.hashes()
        a, b = (rolling.spans(hashes, at, at + length) for rolling in (OF_WORDS, OF_WORDS_TOO))
        for n in np.unique(length).tolist():
            order = np.flatnonzero(length == n)
            order = order[np.lexsort((item[order], b[order], a[order]))]
            other = np.ones(len(order), bool)
            other[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
            listed = other.copy()
            listed[1:] |= item[order][1:] != item[order][:-1]
            known = a[order][other]
            near = np.zeros(1 << 20, bool)
            near[(known >> np.uint64(44)).astype(np.int64)] = True
            self.sets[n] = near, known, at[order][other], np.append(np.flatnonzero(other[listed]), listed.sum()), item[order][listed]

    def phrase(self, lo: int, n: int) -> bytes:
        return b" ".join([self.joined[s:e] for s, e in zip(self.starts[lo:lo + n].tolist(), self.ends[lo:lo + n].tolist())])

    def find(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Which words lie in a window of an item, and the items found in each text."""
        delta, found = np.zeros(len(words.starts) + 1, np.int64), [set() for _ in words.first[1:]]
        hashes, room, text_of = words.hashes(), words.room(), words.text_of()
        for n, (near, known, place, begins, members) in self.sets.items():
            of_windows = windows(hashes, n)
            at = np.flatnonzero(near[(of_windows >> np.uint64(44)).astype(np.int64)])
            at = at[room[at] >= n]
            first, last = (np.searchsorted(known, of_windows[at], side) for side in ("left", "right"))
            for i in np.flatnonzero(first < last).tolist():
                lo = int(at[i])
                phrase = words.phrase(lo, lo + n)
                for k in range(first[i], last[i]):
                    if self.phrase(int(place[k]), n) == phrase:
                        delta[lo] += 1
                        delta[lo + n] -= 1
                        found[text_of[lo]].update(self.ids[m] for m in members[begins[k]:begins[k + 1]].tolist())
        return np.cumsum(delta[:-1]) > 0, found


def find_leaks(docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id",
               item_text: str = "text", width: int = 13, share: int = 20, max_set_bytes: int = 128 << 20) -> DataFrame:
    """Scan every document for word windows of test items.

    A window is ``width`` consecutive words of an item; a shorter item is one window. Words are
    runs of digits, letters and non-ASCII characters; A-Z count as a-z. The items' windows are a
    hash set that every task holds; a hit is verified against the window's text. If a set would take
    more than ``max_set_bytes``, the items are dealt over several, scanned for one after the other.

    Returns the struct ``row`` with the columns of ``keep``, and ``n_words``, ``n_hit`` (words in
    some window), ``items`` (sorted ids), ``contaminated`` (one word in ``share`` or more is hit)
    and ``clean_text`` (the text without the spans from first to last word of each run of hits).
    A null or empty text has no words and no hits. An item without text or words has no windows;
    a null item id counts as an empty one. With no items, nothing is hit.
    """
    listed = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                          F.coalesce(F.col(item_text).cast("string"), F.lit("")).cast("binary").alias("text"))
    n_words = F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    size = listed.agg(F.sum(F.length("text") + 20 + WORD_BYTES * n_words)).first()[0] or 0
    parts = size // max_set_bytes + 1
    schema = "n_words long, n_hit long, items array<string>, contaminated boolean, clean_text string, hit binary"
    out = None
    for k in range(parts):
        part = listed if parts == 1 else listed.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == k)
        grams = docs.sparkSession.sparkContext.broadcast(
            Grams([(r.id, bytes(r.text)) for r in part.toLocalIterator()], width))

        def work(texts, batch, grams=grams):
            words = Words([t.lower() for t in texts], WORD_LIKE)
            hit, found = grams.value.find(words)
            before = batch.to_pydict() if "hit" in batch.schema.names else None
            made = defaultdict(list)
            for i, t in enumerate(texts):
                lo, hi = words.first[i], words.first[i + 1]
                own, ids = hit[lo:hi], found[i]
                if before:
                    own, ids = own | np.frombuffer(before["hit"][i], bool), ids | set(before["items"][i])
                n = int(own.sum())
                made["n_words"].append(hi - lo)
                made["n_hit"].append(n)
                made["items"].append(sorted(ids))
                made["contaminated"].append(n > 0 and share * n >= hi - lo)
                made["clean_text"].append(without(t, own, words.starts[lo:hi] - words.offsets[i], words.ends[lo:hi] - words.offsets[i]) if n else t)
                made["hit"].append(own.tobytes() if parts > 1 else None)
            kinds = dict(n_words=pa.int64(), n_hit=pa.int64(), items=pa.list_(pa.string()), contaminated=pa.bool_(), hit=pa.binary())
            return {c: pa.array(v, kinds[c]) if c in kinds else pa.array(v, pa.binary()).cast(pa.string()) for c, v in made.items()}

        if out is None:
            inner = docs if parts == 1 else docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text).alias("text"))
            out = map_texts(inner, keep if parts == 1 else ["row", "text"], text if parts == 1 else "text", work, schema)
        else:
            again = out.checkpoint().select("row.*", "hit", "items")
            out = map_texts(again, ["row", "text"], "text", work, schema, {"hit": F.col("hit"), "items": F.col("items")})
    out = out.drop("hit")
    return out if parts == 1 else out.withColumn("row", F.col("row.row"))


def without(text: bytes, hit: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The text without each run of hit words."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    kept, at = [], 0
    for lo, hi in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(text[at:starts[lo]])
        at = int(ends[hi - 1])
    return b"".join([*kept, text[at:]])
