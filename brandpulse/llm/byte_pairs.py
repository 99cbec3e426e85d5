"""Byte-pair encoding of whole texts, and decoding, by joining encoded halves."""

from __future__ import annotations

import base64
import os
from itertools import takewhile

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from brandpulse.llm.texts import map_texts

#: How text is split before bytes are merged; no token crosses from one match to the next.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The furthest that a match looks ahead from its start (a contraction), and past its end.
FROM_START, PAST_END = 3, 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes long texts in halves and joins them.

    Encoded texts form a monoid: ``join`` gives the tokens of two texts put together, whatever the
    order in which parts are joined, so that a text's parts can be encoded anywhere.

    Two things can change where halves meet. A match of the split pattern can differ near the end
    of the left half: all matches stay whose decision did not look past it. From there, the text is
    matched anew until a match begins where one of the right half's begins; as a match depends only
    on the text after its start, all later ones stay. Within one long match, the tokens on both
    sides stay if each pair of neighbours is what merging that pair's own bytes gives; else a
    window around the seam that doubles each time is merged anew.
    """

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = 1 << 14):
        self.core = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pattern, self.leaf = regex.compile(PATTERN), leaf_chars
        self.piece = self.core._encode_single_piece
        self.pair_stays: dict[tuple[int, int], bool] = {}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        if len(text) <= self.leaf:
            return self.core.encode_to_numpy(text) if text else np.empty(0, np.uint32)
        middle = len(text) // 2
        return self.join(text[:middle], self.encode(text[:middle]), text[middle:], self.encode(text[middle:]))

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """Token ids of left + right, from those of each."""
        if not left or not right:
            return right_ids if right else left_ids
        start, size = self.stable_end(left), 64
        end, meet = left[start:], None
        while meet is None:
            window = right[:size]
            whole = size >= len(right)
            begins = {m.start() for m in self.settled(window, whole)}
            matches = self.settled(end + window, whole)
            meet = next((m.start() - len(end) for m in matches if m.start() - len(end) in begins), len(right) if whole else None)
            size *= 2
        seam = [i for m in matches if m.start() - len(end) < meet for i in self.merge(m.group().encode())]
        return np.concatenate([left_ids[:len(left_ids) - self.count(end, left_ids[::-1])], np.array(seam, np.uint32),
                               right_ids[self.count(right[:meet], right_ids):]])

    def settled(self, text: str, whole: bool = False, start: int = 0) -> list[regex.Match]:
        """The first matches from ``start``, as far as text after this one (unless it is whole) can't change them."""
        matches = self.pattern.finditer(text, start)
        return list(takewhile(lambda m: whole or max(m.end() + PAST_END, m.start() + FROM_START) <= len(text), matches))

    def stable_end(self, text: str) -> int:
        """Where the first match begins that more text could change."""
        size = 64
        while True:
            at = max(0, len(text) - size)
            # whatever came before, a match begins where blanks follow a letter or number
            begin = next((m.start() + 1 for m in regex.finditer(r"[\p{L}\p{N}](?=\s)", text[at:])), None) if at else 0
            if begin is not None:
                matches = self.settled(text, start=at + begin)
                return matches[-1].end() if matches else at + begin
            size *= 2

    def count(self, text: str, ids: np.ndarray) -> int:
        """How many of the first ids make up the text's bytes."""
        left, n = len(text.encode()), 0
        while left > 0:
            left -= len(self.core.decode_single_token_bytes(int(ids[n])))
            n += 1
        return n

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one match, halves first if it is long."""
        if len(data) <= self.leaf:
            return self.piece(data)
        a, b = self.merge(data[:len(data) // 2]), self.merge(data[len(data) // 2:])
        size = 1
        while True:
            i, j = max(0, len(a) - size), min(len(b), size)
            middle = self.piece(self.core.decode_bytes(a[i:] + b[:j]))
            if (i == 0 or self.stays(a[i - 1], middle[0])) and (j == len(b) or self.stays(middle[-1], b[j])):
                return a[:i] + middle + b[j:]
            size *= 2

    def stays(self, a: int, b: int) -> bool:
        """Whether merging the bytes of two tokens gives these tokens."""
        if (a, b) not in self.pair_stays:
            if len(self.pair_stays) > 1 << 18:
                self.pair_stays.clear()
            self.pair_stays[a, b] = self.piece(self.core.decode_bytes([a, b])) == [a, b]
        return self.pair_stays[a, b]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of token ids: halves decoded and put together."""
        if len(ids) <= self.leaf:
            return self.core.decode_bytes(ids.tolist())
        return self.decode(ids[:len(ids) // 2]) + self.decode(ids[len(ids) // 2:])


def encode_texts(docs: DataFrame, keep: list[str], ranks_path: str, text: str = "text") -> DataFrame:
    """Token ids of whole texts, and the bytes that these decode to.

    ``ranks_path`` is a rank file that the driver reads; its ranks (a megabyte or so) go to all
    tasks. Strings that look like special tokens are ordinary text. Returns the struct ``row`` with the columns of
    ``keep``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``. A null
    or empty text has no tokens.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    held: dict[str, Encoder] = {}

    def work(texts, batch):
        if "encoder" not in held:
            held["encoder"] = Encoder(ranks.value)
        encoder = held["encoder"]
        ids = [encoder.encode(t.decode(errors="replace")) for t in texts]
        return {"n_tokens": pa.array([len(x) for x in ids]), "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                "decoded": pa.array([encoder.decode(x) for x in ids], pa.binary())}

    return map_texts(docs, keep, text, work, "n_tokens long, ids binary, decoded binary")


def default_ranks(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
