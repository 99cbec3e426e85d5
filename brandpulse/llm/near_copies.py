"""Near copies by 64-bit fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.graph import components
from brandpulse.llm.texts import column, map_texts, stored, whole_groups

STRIPE = 256


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority, bit by bit, of the hashes of a text's word shingles, as a signed integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 14):
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[at:at + (1 << 14)], ends[at:at + (1 << 14)])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 4) -> DataFrame:
    """The struct ``row`` with the columns of ``keep``, and ``fingerprint``.

    Words are runs without blanks, A-Z as a-z; a text of fewer words than a shingle is one
    shingle. A null or empty text has fingerprint zero.
    """
    return map_texts(docs, keep, text, lambda texts, _: {"fingerprint": pa.array([fingerprint(t, shingle) for t in texts], pa.int64())},
                     "fingerprint long")


def near(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of some different fingerprints, the first one that links of at most ``radius`` bits lead to.

    They are compared tile by tile in order of their numbers of set bits. Tiles are skipped
    where these differ by more than the radius.
    """
    ones = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(ones, kind="stable")
    prints, ones, labels = prints[order], ones[order], np.arange(len(prints))
    for lo in range(0, len(prints), STRIPE):
        rows = prints[lo:lo + STRIPE]
        upto = np.searchsorted(ones, ones[lo:lo + STRIPE][-1] + radius, "right")
        for left in range(lo, upto, 16 * STRIPE):
            tile = np.bitwise_count(rows[:, None] ^ prints[None, left:min(upto, left + 16 * STRIPE)]) <= radius
            for i in np.flatnonzero(tile.sum(1) > (left == lo)).tolist():
                found = np.append(labels[left:left + tile.shape[1]][tile[i]], labels[lo + i])
                least = found.min()
                if least != found.max():
                    labels[np.isin(labels, found)] = least
    out = np.empty(len(labels), np.int64)
    out[order] = order[labels]
    return out


def link(prints: DataFrame, radius: int = 4, bands: int = 5, tile_rows: int = 4096) -> DataFrame:
    """``id`` and ``component`` for ids whose fingerprints some link joins to a smaller id.

    ``prints`` has ``id`` and ``fingerprint``. Fingerprints link if at most ``radius`` bits differ;
    each different one is compared once. As ``bands`` is larger than ``radius``, two linked ones agree in
    one of so many bands of bits, so only fingerprints with an equal band are compared, all of them:
    in bands with more than ``tile_rows``, each pair of tiles is a task's work of its own.
    """
    if bands <= radius:
        raise ValueError("bands must be more than radius")
    cuts = [64 * k // bands for k in range(bands + 1)]
    first = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprints")
    band = lambda k: F.struct(F.lit(k).alias("band"), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - cuts[k + 1]), 64 - cuts[k + 1] + cuts[k]).alias("bits"))
    keyed = first.select("id", "fingerprint", F.explode(F.array(*[band(k) for k in range(bands)])).alias("key")).select("id", "fingerprint", "key.*")
    full = keyed.groupBy("band", "bits").count().where(F.col("count") > tile_rows) \
        .select("band", "bits", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    dealt = keyed.join(full, ["band", "bits"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn("own", own) \
        .withColumn("other", F.explode(F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), F.col("own"))))) \
        .select("band", "bits", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "id", "fingerprint")
    keys = ["band", "bits", "one", "two"]

    def compare(batches):
        for table in whole_groups(batches, keys):
            new = np.zeros(table.num_rows, bool)
            for k in keys:
                values = table[k].to_numpy()
                new[1:] |= values[1:] != values[:-1]
            starts = np.concatenate(([0], np.flatnonzero(new), [table.num_rows]))
            prints, ids, a, b = table["fingerprint"].to_numpy().view(np.uint64), table["id"].to_numpy(), [], []
            for lo, hi in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if hi - lo > 1:
                    labels = near(prints[lo:hi], radius)
                    at = np.flatnonzero(labels != np.arange(hi - lo))
                    a.append(ids[lo:hi][at])
                    b.append(ids[lo:hi][labels[at]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return components(dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long"))


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` (the smallest id that links lead to) of each document.

    Fingerprints are made of ``shingle`` words and link at ``radius`` or fewer differing bits.
    Documents with equal fingerprints are linked, those without words too. ``doc_id`` is an
    integer; documents without one are left out.
    """
    prints = fingerprints(docs.where(column(doc_id).isNotNull()), [doc_id], text, shingle) \
        .select(F.col("row")[doc_id].cast("long").alias("id"), "fingerprint")
    prints = stored(prints, "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    of_print = first.join(link(prints, radius), F.col("first") == F.col("id"), "left") \
        .select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    # stored, so that Spark can split the join where very many copies share a fingerprint
    return prints.join(stored(of_print, "components"), "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents, one of each group of near copies: that with the smallest id. Those without an id stay."""
    found = group_near_copies(docs, doc_id, text, shingle, radius).where(F.col("id") != F.col("component_id")).select("id")
    return docs.join(found, docs[f"`{doc_id}`"] == found["id"], "left_anti")
