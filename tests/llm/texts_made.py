"""Small corpora made up for the tests: copies, near copies, shared lines and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("row", T.StringType()),
                       T.StructField("id", T.StringType()), T.StructField("a.b", T.IntegerType())])


def documents(spark, texts, partitions=3):
    """Documents with ids from 0, and extra columns whose names operators may use themselves."""
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def corpus(seed=1, n=120):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "a", "Élan", "été", "ñu", "x1", "it's", "日本", "Zoo"] + [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(70)]
    line = "This line of more than forty characters is in many documents"
    texts = []
    for i in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([0, 1, 3, 30, 80, 200, 400]))]
        if i % 3 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[rng.randrange(0, 15):]
        text = "".join(w + rng.choice([" ", "  ", "\n", "\t ", " \r\n"]) for w in words)
        if i % 4 == 0:
            text += f"\n {line.upper() if i % 8 else line}\t\n{line}"
        texts.append(text)
    for i in range(n // 4):
        words = texts[rng.randrange(len(texts))].split(" ")
        if i % 2:
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts + [None, "", " \n\t", "ha " * 300, "ha " * 260, "\n" * 5, "é" * 50 + "\n" + "é" * 39, "a\x0bb\x0cc\x1cd e f"]
