"""Words and window hashes of many texts at once.

Documents are handled as UTF-8 bytes in numpy arrays. Texts are taken in groups of a few
megabytes, and byte-sized work is done in short sections, so that memory stays bounded however
long the batches are that Spark hands over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 1 << 21
SECTION = 1 << 15
BLANKS = b" \t\n\x0b\x0c\r"

#: Byte classes: anything but blanks; digits, lower-case letters and all of non-ASCII.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[list(BLANKS)] = False
WORD_LIKE = np.zeros(256, bool)
WORD_LIKE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


class Rolling:
    """Polynomial hashes modulo 2**64 of any spans of an array, from its running sums."""

    def __init__(self, base: int):
        self.base, self.back = base, pow(base, -1, 1 << 64)
        self.up, self.down = powers(self.base, SECTION), powers(self.back, SECTION)

    def spans(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of values[s:e] for each pair; starts and ends both ascend."""
        at_start, at_end = np.zeros(len(starts), np.uint64), np.zeros(len(ends), np.uint64)
        many = len(values) // SECTION + 1
        scale, unscale = powers(pow(self.base, SECTION, 1 << 64), many), powers(pow(self.back, SECTION, 1 << 64), many)
        before = np.uint64(0)
        for k, off in enumerate(range(0, len(values), SECTION)):
            part = values[off:off + SECTION]
            sums = np.cumsum(part * self.up[:len(part)], dtype=np.uint64) * scale[k] + before
            for at, out in ((starts, at_start), (ends, at_end)):
                lo, hi = np.searchsorted(at, [off + 1, off + len(part) + 1])
                out[lo:hi] = sums[at[lo:hi] - (off + 1)]
            before = sums[-1]
        return mixed((at_end - at_start) * self.down[starts % SECTION] * unscale[starts // SECTION])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


OF_BYTES, OF_WORDS, OF_WORDS_TOO = Rolling(0x9E3779B97F4A7C15), Rolling(0xD1342543DE82EF95), Rolling(0xA0761D6478BD642F)


class Words:
    """The words of several texts: byte spans in one buffer, and the texts' first words."""

    def __init__(self, texts: list[bytes], kind: np.ndarray):
        self.joined = b"\n".join(texts) + b"\n"
        self.bytes = np.frombuffer(self.joined, np.uint8)
        inside = kind[self.bytes]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if inside[0]:
            edges = np.concatenate(([0], edges))
        self.starts, self.ends = edges[::2], edges[1::2]
        sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.offsets = np.concatenate(([0], np.cumsum(sizes)))
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        return OF_BYTES.spans(self.bytes, self.starts, self.ends)

    def text_of(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def room(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))

    def phrase(self, lo: int, hi: int) -> bytes:
        """Words lo to hi, joined by single spaces."""
        return b" ".join([self.joined[s:e] for s, e in zip(self.starts[lo:hi].tolist(), self.ends[lo:hi].tolist())])


def windows(values: np.ndarray, width: int, rolling: Rolling = OF_WORDS) -> np.ndarray:
    """The hash of each run of ``width`` values, by its first; they may cross from text to text."""
    at = np.arange(max(0, len(values) - width + 1))
    return rolling.spans(values, at, at + width)


def groups(batch: pa.RecordBatch, size: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about GROUP_BYTES of text each, one row at least."""
    total = np.cumsum(np.asarray(size(batch).fill_null(0)), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        upto = int(np.searchsorted(total, (total[at - 1] if at else 0) + GROUP_BYTES, "right"))
        upto = max(upto, at + 1)
        yield batch.slice(at, upto - at)
        at = upto


def column(name: str) -> Column:
    return F.col(f"`{name}`")


def map_texts(docs: DataFrame, keep: list[str], text: str,
              work: Callable[[list[bytes], pa.RecordBatch], dict[str, pa.Array]], schema: str,
              more: dict[str, Column] | None = None) -> DataFrame:
    """Run ``work`` over groups of whole texts and return its columns beside the kept ones.

    The result has a struct ``row`` with the columns of ``keep``, so that they can have any names,
    and the columns of ``schema``. A null text counts as empty. ``more`` are columns that only
    ``work`` sees. ``work`` returns one value per text for each column of ``schema``.
    """
    import pyarrow.compute as pc
    from pyspark.sql.types import StructType

    given = docs.select(F.struct(*[column(c) for c in keep]).alias("row"), column(text).cast("string").cast("binary").alias("text"),
                        *[c.alias(n) for n, c in (more or {}).items()])
    fields = StructType.fromDDL(schema).names
    out = StructType([given.schema["row"], *StructType.fromDDL(schema).fields])

    def run(batches):
        for batch in batches:
            for part in groups(batch, lambda b: pc.binary_length(b["text"])):
                made = work([t or b"" for t in part["text"].to_pylist()], part)
                yield pa.RecordBatch.from_arrays([part["row"], *[made[c] for c in fields]], ["row", *fields])

    return given.mapInArrow(run, out)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups of equal keys, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        for k in keys:
            values = batch[k].to_numpy()
            new[1:] |= values[1:] != values[:-1]
            new[0] |= bool(held) and values[0] != held[-1][k][-1].as_py()
        if new.any():
            last = int(np.flatnonzero(new)[-1])
            if held or last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back: what is lost is not computed anew."""
    from brandpulse.sources.tables import new_location
    path = new_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
