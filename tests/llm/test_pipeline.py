"""The corpus pipeline over small tables made up for the test."""

import random
import tempfile

import corpus_pipeline

PLAIN = [f"word{i}" for i in range(2000)]


def test_each_stage_takes_effect(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choices(PLAIN, k=n))
    line, item = text(12), text(30)
    texts = [text(100) for _ in range(60)]
    texts[:20] = [t + " nasty vile awful" for t in texts[:20]]
    texts[20:26] = [f"{t}\n{line}" for t in texts[20:26]]
    texts[30] = texts[31]
    texts[40] += " " + item
    texts += [None, ""]
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 20)) for i in range(60) if i % 3], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(out) == sorted(set(range(20, 61)) - {31, 40})
    assert all(r.decodes for r in out.values())
    assert out[25].n_tokens > out[20].n_tokens + 10
