"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the documents that its predecessor kept and the folder of the other
tables, and returns what it keeps, with the columns of ``documents``. The last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm import byte_pairs, contamination, lines, near_copies, toxicity
from brandpulse.llm.queries import read
from brandpulse.llm.texts import stored

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score less than 0.7 by the labelled examples nearest to them."""
    examples = toxicity.learn(docs, read(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, examples, docs.columns).where(F.col("score") < TOXIC).select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that five or more of them share but in the last of these."""
    found = lines.drop_shared_lines(docs, docs.columns)
    text = F.when(F.col("row.text").isNotNull(), F.col("kept_text"))
    kept = {"text": text, "n_chars": F.when(F.col("n_dropped") > 0, F.length(text)).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)}
    return found.select(*[kept.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: fingerprints of four words, four bits apart at most."""
    return near_copies.drop_near_copies(docs, shingle=4, radius=4)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats test items."""
    found = contamination.find_leaks(docs, read(spark, sf_dir, "benchmark"), docs.columns)
    return found.where(~F.col("contaminated")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    found = byte_pairs.encode_texts(docs, ["doc_id", "lang", "source", "text"], byte_pairs.default_ranks())
    same = F.col("decoded") == F.coalesce("row.text", F.lit("")).cast("binary")
    return found.select("row.doc_id", "row.lang", "row.source", "n_tokens", "ids", same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; what each returns is stored for the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
