"""A log-bilinear language model over words, learned from a corpus and applied to it."""

from __future__ import annotations

import copy
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.texts import NOT_BLANK, Words, column, map_texts, mixed, stored

#: The token after a text's last word.
END = np.uint64(0x5851F42D4C957F2D)
REACH = 6
#: Places trained on at once; scored at once by class; and scored at once by word.
BATCH, ROWS, PLACES = 4096, 256, 1 << 17
#: Values of a model that travel in one row.
BLOCK = 1 << 14


@dataclass
class Vocabulary:
    """Word counts of the corpus, as far as every task needs them.

    Words are numbered class by class. The most frequent ones are classes of their own. All others fall
    into classes by their first bytes, where frequent words have numbers of their own and the rest of the
    class, words never seen included, shares the last one.
    """

    tokens: int
    distinct: int
    frequent: np.ndarray  # hashes of many frequent words, in order
    counts: np.ndarray  # their counts
    numbers: np.ndarray  # and their numbers; -1: the last one of their class
    first: np.ndarray  # for each class: its first number; and the number of numbers
    stems: int  # classes by first bytes; they come last
    number_counts: np.ndarray  # for each number: its tokens in the corpus
    rest_total: np.ndarray  # for each class by first bytes: the rest's tokens, distinct words and one for all unseen ones

    def __post_init__(self):
        self.keys = np.append(self.frequent, ~np.uint64(0))
        self.begins = np.searchsorted(self.frequent, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))

    def end(self) -> int:
        """The number of a text's end."""
        at = np.flatnonzero(self.frequent == END)
        return int(self.numbers[at[0]]) if len(at) else 0

    def look_up(self, hashes: np.ndarray, stems: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of words, whether each stands for the rest of its class, and counts (0 for those not among the frequent ones)."""
        at = self.begins[(hashes >> np.uint64(44)).astype(np.int64)]
        while (less := self.keys[at] < hashes).any():  # a few steps, as hashes are spread evenly
            at += less
        known = self.keys[at] == hashes
        numbers = np.where(known, np.append(self.numbers, -1)[at], -1)
        rest = numbers < 0
        return np.where(rest, self.first[len(self.first) - self.stems:][stems] - 1, numbers), rest, np.where(known, np.append(self.counts, 0)[at], 0)


def tokens(texts: list[bytes], stems: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of lower-cased texts, their hashes and the numbers of their first bytes' classes."""
    words = Words([t.lower() for t in texts], NOT_BLANK)
    first = np.zeros(len(words.starts), np.uint64)
    for k in range(3):
        at = np.minimum(words.starts + k, words.ends - 1)
        first = first << np.uint64(8) | words.bytes[at]
    return words, words.hashes(), (mixed(first) % np.uint64(stems)).astype(np.int64)


def count_words(docs: DataFrame, text: str, stems: int) -> DataFrame:
    """``word`` (hash), ``stem`` and ``n`` of every token of the texts."""

    def count(texts, batch):
        words, hashes, stem = tokens(texts, stems)
        found, first, n = np.unique(hashes, return_index=True, return_counts=True)
        empty = [None] * (len(texts) - 1)
        column_ = lambda v: pa.array([v, *empty], pa.list_(pa.int64()))
        return {"word": column_(np.append(found, END).view(np.int64)), "stem": column_(np.append(stem[first], 0)), "n": column_(np.append(n, len(texts)))}

    return map_texts(docs, [], text, count, "word array<long>, stem array<long>, n array<long>") \
        .where("word is not null").select(F.inline(F.arrays_zip("word", "stem", "n"))) \
        .groupBy("word").agg(F.min("stem").alias("stem"), F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``most`` words with their counts and classes, largest count first: all words from some count on, and the end.

    That count comes from a histogram, so no task sees more words than are returned.
    """
    level = F.floor(F.log2("n") * 64)
    least, total = None, 0
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += r["count"]
        if total > most:
            break
        least = r.level
    table = counts.where((level >= F.lit(least).cast("long")) | (F.col("word") == int(END))).select("word", "n", "stem").toArrow()
    word, n, stem = (table[c].to_numpy() for c in ("word", "n", "stem"))
    order = np.lexsort((word, -n))
    return word[order].view(np.uint64), n[order], stem[order]


def sums_at(columns: np.ndarray, rows: Iterable[np.ndarray], n: int) -> np.ndarray:
    """For each row of values, their sums by column number."""
    return np.stack([np.bincount(columns, r, n) for r in rows], dtype=np.float32, casting="same_kind")


def numbered(columns: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The different ones of ``n`` columns, and the place among them of each one given."""
    places = np.zeros(n, np.int64)
    places[columns] = 1
    found = np.flatnonzero(places)
    places[found] = np.arange(len(found))
    return found, places[columns]


class Model:
    """Chances of a word in two steps, its class and then the word within it.

    Both compare vectors with the one expected after the words before, which is the sum of their context
    vectors, each weighed by its distance. A word's context vector is its class's plus its own.
    ``first`` tells the first word of each class, and the number of words; that number stands for nothing.
    Vectors are columns; the last row of ``output`` and ``own_output`` are biases.
    """

    def __init__(self, first: np.ndarray, size: int, seed: int = 7):
        self.first, self.size = first, size
        self.classes, self.n_words = classes, n = len(first) - 1, int(first[-1])
        self.class_of = np.append(np.repeat(np.arange(classes), np.diff(first)), classes)
        rng = np.random.default_rng(seed)
        self.context = rng.normal(0, 0.1, (size, classes + 1)).astype(np.float32)
        self.output = rng.normal(0, 0.1, (size + 1, classes)).astype(np.float32)
        self.reach = np.full((REACH, size, 1), 1 / REACH, np.float32)
        self.own_context, self.own_output = np.zeros((size, n + 1), np.float32), np.zeros((size + 1, n), np.float32)
        self.context[:, -1] = 0

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.output, self.reach, self.own_context, self.own_output]

    def replace(self, values: np.ndarray) -> None:
        at = 0
        for p in self.parts():
            p[...] = values[at:at + p.size].reshape(p.shape)
            at += p.size

    def contexts(self, sequence: np.ndarray) -> np.ndarray:
        return self.context.take(self.class_of[sequence], 1) + self.own_context.take(sequence, 1)

    def predicted(self, contexts: np.ndarray) -> np.ndarray:
        """The vector expected at each place of a sequence after its first REACH ones, and a one for the bias."""
        n = contexts.shape[1] - REACH
        out = np.ones((self.size + 1, n), np.float32)
        out[:-1] = sum(self.reach[j] * contexts[:, REACH - 1 - j:REACH - 1 - j + n] for j in range(REACH))
        return out

    def log_probabilities(self, sequence: np.ndarray) -> np.ndarray:
        """The natural logarithm of each word's probability after those before it; they sum to one over all words."""
        out = np.zeros(len(sequence), np.float32)
        for at in range(0, len(sequence) - REACH, PLACES):
            part = sequence[at:at + PLACES + REACH]
            wanted = np.flatnonzero(part[REACH:] < self.n_words)
            words, vectors = part[REACH:][wanted], self.predicted(self.contexts(part)).T[wanted]
            classes, found = self.class_of[words], np.empty(len(wanted), np.float32)
            for i in range(0, len(wanted), ROWS):
                found[i:i + ROWS] = chances(vectors[i:i + ROWS], self.output, classes[i:i + ROWS])
            order = np.argsort(classes.astype(np.int16 if self.classes < 1 << 15 else np.int64), kind="stable")
            bounds = np.searchsorted(classes[order], np.arange(self.classes + 1))
            for c in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(self.first) > 1)):
                of_class, first = np.ascontiguousarray(self.own_output[:, self.first[c]:self.first[c + 1]]), self.first[c]
                for i in range(bounds[c], bounds[c + 1], ROWS):
                    here = order[i:min(i + ROWS, bounds[c + 1])]
                    found[here] += chances(vectors[here], of_class, words[here] - first)
            out[at + REACH + wanted] = found
        return out

    def learn(self, sequence: np.ndarray, counts: np.ndarray, state: list[np.ndarray], rng: np.random.Generator,
              samples: int = 64, within: int = 3, rate: float = 0.1) -> None:
        """Noise-contrastive estimation: tell each class from ``samples`` others drawn by frequency, and each word from ``within`` of its class."""
        upto = np.append(0, np.cumsum(counts + 1.0))
        mass = np.diff(upto[self.first])
        log_noise = np.log(mass / upto[-1] * samples).astype(np.float32)
        log_within = np.log((counts + 1) / mass[self.class_of[:-1]] * within).astype(np.float32)
        to_draw = np.cumsum(mass)
        for at in range(0, len(sequence) - REACH, BATCH):
            part = sequence[at:at + BATCH + REACH]
            wanted = part[REACH:] < self.n_words
            if not wanted.any():
                continue
            contexts, words = self.contexts(part), part[REACH:][wanted]
            vectors, own = self.predicted(contexts)[:, wanted], self.class_of[words]
            drawn = np.minimum(np.searchsorted(to_draw, rng.random(samples) * upto[-1]), self.classes - 1)
            outputs, noise = self.output.take(own, 1), self.output[:, drawn]
            with np.errstate(over="ignore"):  # exp may be infinite: a chance of 0
                of_own = 1 / (1 + np.exp((vectors * outputs).sum(0) - log_noise[own]))
                of_drawn = -noise.T @ vectors
                of_drawn += log_noise[drawn, None]
                np.exp(of_drawn, out=of_drawn)
            of_drawn += 1
            np.divide(-1, of_drawn, out=of_drawn)
            back = of_own * outputs + noise @ of_drawn
            output = sums_at(own, of_own * vectors, self.classes)
            np.add.at(output.T, drawn, of_drawn @ vectors.T)

            inner = np.flatnonzero(np.diff(self.first)[own] > 1)
            if len(inner):
                of = own[inner]
                others = np.searchsorted(upto, upto[self.first[of]] + rng.random((within, len(inner))) * mass[of], "right") - 1
                others = np.concatenate([words[None, inner], np.minimum(others, self.first[of + 1] - 1)])
                theirs, here = self.own_output.take(others, 1), vectors[:, inner]
                with np.errstate(over="ignore"):
                    miss = -1 / (1 + np.exp(log_within[others] - (theirs * here[:, None]).sum(0)))
                miss[0] += 1
                theirs *= miss
                back[:, inner] += theirs.sum(1)
                met, of = numbered(others.ravel(), self.n_words)
                self.step(self.own_output, state[4], sums_at(of, ((miss * v).ravel() for v in here), len(met)), rate, met)

            to_all = np.zeros((self.size, len(part) - REACH), np.float32)
            to_all[:, wanted] = back[:-1]
            to_context, reach = np.zeros((self.size, len(part)), np.float32), np.empty_like(self.reach)
            for j in range(REACH):
                span = slice(REACH - 1 - j, REACH - 1 - j + to_all.shape[1])
                to_context[:, span] += self.reach[j] * to_all
                reach[j, :, 0] = np.einsum("ij,ij->i", contexts[:, span], to_all)
            met, of = numbered(part, self.n_words + 1)
            own_context = sums_at(of, to_context, len(met))
            context = sums_at(self.class_of[met], own_context, self.classes + 1)
            for values, seen, change in zip(self.parts(), state, (context, output, reach)):
                self.step(values, seen, change / len(words), rate, slice(None))
            self.step(self.own_context, state[3], own_context, rate, met)
            self.context[:, -1] = self.own_context[:, -1] = 0

    @staticmethod
    def step(values: np.ndarray, state: np.ndarray, change: np.ndarray, rate: float, at: np.ndarray | slice) -> None:
        """Change the columns ``at``, by less the more they have changed before."""
        seen = state[:, at] + change * change
        state[:, at] = seen
        values[:, at] += rate * change / np.sqrt(seen)

    def fresh_state(self) -> list[np.ndarray]:
        """No changes so far. Words' own values start slowly, since rare words have few examples."""
        return [np.full(p.shape, 1e-6 if i < 3 else 1, np.float32) for i, p in enumerate(self.parts())]


def chances(vectors: np.ndarray, weights: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log-probability of one column of ``weights`` for each vector, in proportion to the exponential of their product."""
    scores = vectors @ weights
    of_own = scores[np.arange(len(own)), own]
    if (vectors ** 2).sum(1).max() * (weights ** 2).sum(0).max() > 60 ** 2:  # else no exponential can overflow
        most = scores.max(1)
        scores -= most[:, None]
        of_own -= most
    return of_own - np.log(np.exp(scores, out=scores) @ np.ones(weights.shape[1], np.float32))


def sequence_of(words: Words, numbers: np.ndarray, end: int, nothing: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts one after the other, each after REACH times nothing; where their words and ends are."""
    of, texts = words.text_of(), np.arange(len(words.first) - 1)
    at, ends = np.arange(len(of)) + (of + 1) * REACH + of, words.first[1:] + (texts + 1) * REACH + texts
    out = np.full(int(ends[-1]) + 1, nothing)
    out[at], out[ends] = numbers, end
    return out, at, ends


@dataclass
class Learned:
    counts: DataFrame
    vocabulary: Vocabulary
    model: Model


def build_vocabulary(counts: DataFrame, top: int, vectors: int, frequent: int, stems: int) -> Vocabulary:
    """Number the ``vectors`` most frequent words, the ``top`` first of them as classes of their own; the end of a text is always one."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, n, stem = most_frequent(counts, frequent)
    alone = (np.arange(len(words)) < top) | (words == END)
    inner = np.flatnonzero(~alone & (np.arange(len(words)) < vectors))
    inner = inner[np.argsort(stem[inner], kind="stable")]
    n_alone = max(1, int(alone.sum()))  # without any texts, the end has a class too
    members = np.bincount(stem[inner], minlength=stems) + 1
    first = np.concatenate([np.arange(n_alone), n_alone + np.append(0, np.cumsum(members))])
    numbers = np.full(len(words), -1)
    numbers[alone] = np.arange(alone.sum())
    numbers[inner] = n_alone + np.arange(len(inner)) + stem[inner]
    number_counts = np.zeros(first[-1])
    number_counts[numbers[numbers >= 0]] = n[numbers >= 0]
    rest_tokens, rest_words = np.zeros(stems), np.zeros(stems)
    for r in counts.groupBy("stem").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        rest_tokens[r.stem], rest_words[r.stem] = r.n, r.words
    own = numbers >= 0
    rest_tokens -= np.bincount(stem[own], n[own], stems)
    rest_words -= np.bincount(stem[own], minlength=stems)
    number_counts[first[n_alone + 1:] - 1] = rest_tokens
    order = np.argsort(words)
    return Vocabulary(total, distinct, words[order], n[order], numbers[order], first, stems, number_counts, rest_tokens + rest_words + 1)


def mean_model(trained: DataFrame) -> np.ndarray | None:
    """The mean of the tasks' values, each weighed by its weight; first over lots of tasks, then over these."""

    def add(table: pa.Table) -> pa.Table:
        sums = [np.zeros(len(table[c][0].as_py()) // 4, np.float32) for c in ("total", "weight")]
        for batch in table.to_batches():
            for c, out in zip(("total", "weight"), sums):
                for v in batch[c]:
                    out += np.frombuffer(v.as_buffer(), np.float32)
        return pa.table({"block": table["block"][:1], "lot": table["lot"][:1], "total": [sums[0].tobytes()], "weight": [sums[1].tobytes()]}, schema=table.schema)

    for keys in (["block", "lot"], ["block"]):
        trained = trained.groupBy(*keys).applyInArrow(add, trained.schema)
    table = trained.toArrow().sort_by("block")
    total, weight = (np.frombuffer(b"".join(table[c].to_pylist()), np.float32) for c in ("total", "weight"))
    return total / weight if len(total) else None


def learn(docs: DataFrame, text: str = "text", top: int = 128, vectors: int = 1 << 14, stems: int = 128, frequent: int = 1 << 18, size: int = 16,
          slices: tuple[int, ...] = (1, 8, 64)) -> Learned:
    """Count all words of the texts and train the model on all of them.

    Tokens are runs without blanks, A-Z as a-z, and an end after each text. The ``vectors`` most frequent words have vectors
    of their own; the others share one for each class. Training goes over the texts in rounds, each over a share
    of them (parts of 64 up to the numbers in ``slices``). In a round, each task trains on its own texts, from the round before's
    model; the round's model is the mean of theirs: by numbers of tokens, and for a word's own values by how much each task learned
    about it. The model's size is fixed; the word counts stay distributed, but for the ``frequent`` ones.
    """
    counts = stored(count_words(docs, text, stems), "word-counts")
    vocabulary = build_vocabulary(counts, top, vectors, frequent, stems)
    model, context = Model(vocabulary.first, size), docs.sparkSession.sparkContext
    # from here, training only adds what the words before tell
    mass = np.add.reduceat(vocabulary.number_counts + 1, vocabulary.first[:-1])
    model.output[-1] = np.log(mass / mass.sum())
    model.own_output[-1] = np.log((vocabulary.number_counts + 1) / mass[model.class_of[:-1]])
    part = F.pmod(F.xxhash64(column(text)), F.lit(64))
    for before, upto in zip((0, *slices), slices):
        held = context.broadcast((vocabulary, model))

        def train(batches, held=held):
            vocabulary, local = held.value
            local = copy.deepcopy(local)
            state, rng, seen = local.fresh_state(), np.random.default_rng(1), 0
            for batch in batches:
                for words, hashes, stem in (tokens([t or b"" for t in batch["text"].slice(at, 256).to_pylist()], stems) for at in range(0, batch.num_rows, 256)):
                    sequence, _, ends = sequence_of(words, vocabulary.look_up(hashes, stem)[0], vocabulary.end(), local.n_words)
                    local.learn(sequence, vocabulary.number_counts, state, rng)
                    seen += len(hashes) + len(ends)
            if seen:
                weight = np.concatenate([np.full(p.size, seen, np.float32) if i < 3 else s.ravel() - np.float32(1 - 1e-4) for i, (p, s) in enumerate(zip(local.parts(), state))])
                total = np.concatenate([p.ravel() for p in local.parts()]) * weight
                lot = TaskContext.get().partitionId() // 256
                for block, at in enumerate(range(0, len(total), BLOCK)):
                    yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "lot": pa.array([lot], pa.int32()),
                                                      "total": [total[at:at + BLOCK].tobytes()], "weight": [weight[at:at + BLOCK].tobytes()]})

        chosen = docs.where((F.coalesce(part, F.lit(0)) >= before) & (part < upto)).select(column(text).cast("string").cast("binary").alias("text"))
        mean = mean_model(chosen.mapInArrow(train, "block int, lot int, total binary, weight binary"))
        if mean is not None:
            model.replace(mean)
    return Learned(counts, vocabulary, model)


def score_texts(docs: DataFrame, learned: Learned, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts: ``id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's. A word without a vector of its own gets its class's rest, times its share of that
    with one more for each word and for all unseen ones. ``base_score`` is the same without context, over all words. A null or empty
    text is an end alone. Each row given is one row of the result, also if ids or whole rows repeat.
    """
    vocabulary, sc = learned.vocabulary, docs.sparkSession.sparkContext
    held, stems = sc.broadcast((vocabulary, learned.model)), vocabulary.stems

    def work(texts, batch):
        vocabulary, model = held.value
        words, hashes, stem = tokens(texts, stems)
        numbers, rest, counts = vocabulary.look_up(hashes, stem)
        sequence, at, ends = sequence_of(words, numbers, vocabulary.end(), model.n_words)
        found = model.log_probabilities(sequence) / np.log(10)
        of, n = words.text_of(), len(texts)
        logs = np.log10(counts + 1.0)
        n_end = float(vocabulary.look_up(np.array([END]), np.zeros(1, np.int64))[2][0])
        total = np.diff(words.first) + 1
        base = np.bincount(of, logs, n) + np.log10(n_end + 1) - total * np.log10(vocabulary.tokens + vocabulary.distinct + 1.0)
        within = np.where(rest, logs - np.log10(vocabulary.rest_total)[stem], 0)
        score = np.bincount(of, found[at] + within, n) + found[ends]
        unknown = np.flatnonzero(counts == 0)
        bounds = np.searchsorted(of[unknown], np.arange(n + 1))
        return {"n_tokens": pa.array(total), "n_known": pa.array(np.bincount(of, counts > 0, n).astype(np.int64) + int(n_end > 0)), "base_score": pa.array(base), "score": pa.array(score),
                "others": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes[unknown].view(np.int64)))}

    given = docs.select(column(doc_id).alias("id"), F.xxhash64(column(text)).alias("of"), column(text).alias("text"))
    scored = map_texts(given, ["id", "of"], "text", work, "n_tokens long, n_known long, base_score double, score double, others array<long>")
    # a text's own row goes along with its less frequent words to where these are counted
    own = F.array(F.struct(F.xxhash64("row.id", "row.of").alias("word"), F.col("n_tokens").alias("n_tokens"), "n_known", "base_score", "score"))
    others = F.transform("others", lambda w: F.struct(w.alias("word"), F.lit(None).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score")))
    rows = scored.select("row.id", "row.of", F.inline(F.concat(own, others)))
    found = rows.join(learned.counts.select("word", "n"), "word", "left").withColumn("n", F.when(F.col("n_tokens").isNull(), F.coalesce("n", F.lit(0))).otherwise(0))
    more = F.log10(F.col("n") + 1.0)
    sums = found.groupBy("id", "of").agg(
        F.count("n_tokens").cast("int").alias("copies"), F.max("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + (F.col("n") > 0).cast("long")).alias("n_known"),
        F.sum(F.col("base_score") + more).alias("base_score"), F.sum(F.col("score") + more).alias("score"))
    # equal rows were added up: they share their sums
    return sums.select("id", "n_tokens", *[(F.col(c) / F.col("copies")).cast(t).alias(c) for c, t in (("n_known", "long"), ("base_score", "double"), ("score", "double"))],
                       F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).drop("copy")
