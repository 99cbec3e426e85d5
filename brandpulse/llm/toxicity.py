"""Toxicity of documents, judged by the labelled examples most like them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.near_copies import fingerprint, near
from brandpulse.llm.suffixes import ranges
from brandpulse.llm.texts import OF_BYTES, WORD_LIKE, Words, column, groups, map_texts

STEM_BYTES = (5, 7)
BLOCK = 256
TEXTS = 256  # scored at once

#: Least effect of a term, examples that draw a term towards no effect, and the vote for the usual share of toxic texts.
FLOOR, DRAWN, DOUBT = 0.25, 5, 0.5


def terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of some texts and of the first bytes of longer words, and the number of the text of each."""
    words = Words([t.lower() for t in texts], WORD_LIKE)
    of = words.text_of()
    hashes, texts_of = [words.hashes()], [of]
    for size in STEM_BYTES:
        long = words.ends - words.starts > size
        hashes.append(OF_BYTES.spans(words.bytes, words.starts[long], words.starts[long] + size) ^ np.uint64(1))
        texts_of.append(of[long])
    return np.concatenate(hashes), np.concatenate(texts_of)


def counted(texts: list[bytes], known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms of some texts that are known: number of the text, place of the term, and how often it is there."""
    hashes, of = terms(texts)
    if not len(known) or not len(hashes):
        return (np.zeros(0, np.int64),) * 3
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    same = known[place] == hashes
    pairs, times = np.unique(of[same] * len(known) + place[same], return_counts=True)
    return pairs // len(known), pairs % len(known), times


def unit(rows: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Weights divided by the length of the vector that their row is."""
    length = np.sqrt(np.bincount(rows, weights ** 2, n))
    return (weights / np.maximum(length[rows], 1e-9)).astype(np.float32)


class Examples:
    """Labelled texts as TF-IDF vectors of all their terms, in an inverted index.

    A term that few examples have has a list of them. The terms that many have are kept in blocks of examples, each with
    the largest weight of every term, which bounds how close an example of the block can be.
    """

    def __init__(self, known: np.ndarray, value: np.ndarray, rows: np.ndarray, places: np.ndarray, times: np.ndarray,
                 ids: np.ndarray, labels: np.ndarray, stands_for: np.ndarray, k: int = 15):
        self.known, self.value, self.ids, self.labels, self.stands_for, self.k = known, value, ids, labels, stands_for, k
        n = len(ids)
        weights = unit(rows, np.log1p(times) * value[places], n)
        holders = np.bincount(places, minlength=len(known))
        common = np.flatnonzero(holders > max(n // 32, 16))
        self.column = np.full(len(known), -1)
        self.column[common] = np.arange(len(common))
        self.blocks = np.zeros((n, len(common)), np.float32)
        dense = self.column[places] >= 0
        self.blocks[rows[dense], self.column[places[dense]]] = weights[dense]
        self.largest = np.array([self.blocks[at:at + BLOCK].max(0) for at in range(0, n, BLOCK)], np.float32).reshape(-(-n // BLOCK), len(common))
        by = np.argsort(places[~dense], kind="stable")
        self.listed, self.weight = rows[~dense][by].astype(np.int32), weights[~dense][by]
        self.starts = np.concatenate(([0], np.cumsum(np.where(self.column < 0, holders, 0))))
        self.share = float((stands_for * labels).sum() / max(stands_for.sum(), 1e-9))

    def nearest(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and numbers of the ``k`` examples most like each text.

        The lists give exact sums for rarer terms. With these, the blocks' bounds tell for which texts a block could
        still hold a closer example; the most promising block comes first.
        """
        n, examples = len(texts), len(self.ids)
        rows, places, times = counted(texts, self.known)
        weights = unit(rows, np.log1p(times) * self.value[places], n)
        dense = self.column[places] >= 0
        vectors = np.zeros((n, self.blocks.shape[1]), np.float32)
        vectors[rows[dense], self.column[places[dense]]] = weights[dense]
        rows, places, weights = rows[~dense], places[~dense], weights[~dense]
        sizes = self.starts[places + 1] - self.starts[places]
        entries = ranges(self.starts[places], sizes)
        sums = np.bincount(np.repeat(rows * examples, sizes) + self.listed[entries], np.repeat(weights, sizes) * self.weight[entries], n * examples) \
            .reshape(n, examples).astype(np.float32)

        cosines, at = np.zeros((n, self.k), np.float32), np.full((n, self.k), -1)
        bounds = vectors @ self.largest.T + np.maximum.reduceat(sums, np.arange(0, examples, BLOCK), axis=1)
        for b in np.argsort(-bounds.sum(0)).tolist():
            rows = np.flatnonzero(bounds[:, b] * (1 + 1e-5) > cosines.min(1))
            members = slice(b * BLOCK, min((b + 1) * BLOCK, examples))
            own = vectors[rows] @ self.blocks[members].T + sums[rows, members]
            both = np.concatenate([cosines[rows], own], 1)
            numbers = np.concatenate([at[rows], np.broadcast_to(np.arange(members.start, members.stop), own.shape)], 1)
            best = np.argpartition(-both, self.k - 1, axis=1)[:, :self.k]
            cosines[rows], at[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(numbers, best, 1)
        order = np.lexsort((at, -cosines), axis=1)
        cosines, at = np.take_along_axis(cosines, order, 1), np.take_along_axis(at, order, 1)
        return cosines, at

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores from 0 to 1, and the cosines and numbers of the examples behind them."""
        if not len(self.ids):
            return np.zeros(len(texts)), np.zeros((len(texts), 0)), np.zeros((len(texts), 0), np.int64)
        found = [self.nearest(texts[lo:lo + TEXTS]) for lo in range(0, len(texts), TEXTS)]
        cosines, at = (np.concatenate(parts) for parts in zip(*found))
        votes = (cosines / np.maximum(cosines[:, :1], 1e-9)).astype(np.float64) ** 2 * self.stands_for[at]
        doubt = DOUBT * self.stands_for.min()
        scores = ((votes * self.labels[at]).sum(1) + doubt * self.share) / (votes.sum(1) + doubt)
        return np.where(cosines.any(1), scores, 0), cosines, at


def term_values(places: np.ndarray, labels: np.ndarray, stands_for: np.ndarray, holders: np.ndarray, documents: int) -> np.ndarray:
    """What each term counts for: its rarity in the corpus, times how much likelier it makes the label.

    ``places`` and the next two have one entry for each term of each example. The second factor is never less than
    ``FLOOR``, so all terms count; for terms of few examples it is drawn towards one of no effect.
    """
    n = len(holders)
    weight = stands_for / max(stands_for.mean(), 1e-9) if len(stands_for) else stands_for
    toxic, all_ = np.bincount(places, weight * labels, n), np.bincount(places, weight, n)
    share = max(float((weight * labels).sum() / max(weight.sum(), 1e-9)), 1e-9)
    surplus = np.log((toxic + DRAWN * share) / (all_ + DRAWN) / share)
    return (np.log((1 + documents) / (1 + holders)) + 1) * np.maximum(surplus, FLOOR)


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          per_label: int = 2000, k: int = 15) -> Examples:
    """Take examples of both labels, with all their terms.

    At most ``per_label`` rows of each label are taken, by a hash of their ids; their whole texts are
    read, and one of each group of near copies stays. Terms are words and the first bytes of longer ones. How rare they are is
    counted over all documents. Rows without id or label don't count.
    """
    spark = docs.sparkSession
    rows = labels.select(column(doc_id).cast("long").alias("id"), column(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    total = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    taken = [rows.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(per_label) for y in (0, 1)]
    chosen = docs.select(column(doc_id).cast("long").alias("id"), column(text).alias("text")).join(F.broadcast(taken[0].union(taken[1])), "id")

    def count(texts, batch):
        hashes, of = terms(texts)
        found = [np.unique(hashes[of == i], return_counts=True) for i in range(len(texts))]
        return {"print": pa.array([fingerprint(t, 4) for t in texts], pa.int64()),
                "terms": pa.array([h.view(np.int64) for h, _ in found], pa.list_(pa.int64())), "counts": pa.array([n for _, n in found], pa.list_(pa.int64()))}

    rows = map_texts(chosen, ["id", "label"], "text", count, "print long, terms array<long>, counts array<long>") \
        .select("row.*", "print", "terms", "counts").toArrow().combine_chunks().sort_by("id")
    group = near(rows["print"].to_numpy().view(np.uint64), 4)
    rows = rows.filter(pa.array(group == np.arange(len(group))))
    ids, y = rows["id"].to_numpy(), rows["label"].to_numpy().astype(np.float64)
    lists = rows["terms"].combine_chunks()
    of = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
    times = rows["counts"].combine_chunks().flatten().to_numpy()
    known, places = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
    held = spark.sparkContext.broadcast(known)

    def spread(batches):
        """Of each task, how many texts have each known term; the last place is for the texts themselves."""
        found = np.zeros(len(held.value) + 1, np.int64)
        for batch in batches:
            for part in groups(batch, lambda b: pc.binary_length(b["text"])):
                found[:-1] += np.bincount(counted(part["text"].to_pylist(), held.value)[1], minlength=len(held.value))
                found[-1] += part.num_rows
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"place": pa.array(some.astype(np.int32)), "n": pa.array(found[some])})

    counts = docs.select(F.coalesce(column(text).cast("string"), F.lit("")).cast("binary").alias("text")).mapInArrow(spread, "place int, n long") \
        .groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(len(known) + 1, np.int64)
    holders[counts["place"].to_numpy()] = counts["n"].to_numpy()
    weight = np.array([total.get(v, 0) / max((y == v).sum(), 1) for v in (0, 1)])[y.astype(int)]
    value = term_values(places, y[of], weight[of], holders[:-1], int(holders[-1]))
    return Examples(known, value, of, places, times, ids, y, weight, k)


def score_toxicity(docs: DataFrame, examples: Examples, keep: list[str], text: str = "text", evidence: int = 3) -> DataFrame:
    """The struct ``row`` with the columns of ``keep``, ``score`` and ``evidence``.

    The score is the toxic share of the votes of the nearest examples by TF-IDF cosine; a vote weighs
    as the square of the cosine, set against the nearest one's, and as the labelled rows that the example stands for. ``evidence`` has id, label and cosine of the
    nearest ones. A text with none of the known terms, as a null or empty one, scores 0, as all do without
    examples.
    """
    held = docs.sparkSession.sparkContext.broadcast(examples)

    def work(texts, batch):
        scores, cosines, at = held.value.score(texts)
        near = [[{"id": int(held.value.ids[i]), "toxic": int(held.value.labels[i]), "cosine": float(c)} for c, i in zip(cs[:evidence], own[:evidence]) if c > 0]
                for cs, own in zip(cosines, at)]
        return {"score": pa.array(np.clip(scores, 0, 1), pa.float64()), "evidence": pa.array(near, pa.list_(pa.struct([("id", pa.int64()), ("toxic", pa.int32()), ("cosine", pa.float64())])))}

    return map_texts(docs, keep, text, work, "score double, evidence array<struct<id: long, toxic: int, cosine: double>>")
