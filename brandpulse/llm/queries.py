"""The operators applied to whole tables; results as counts and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm import (byte_pairs, contamination, copied_bytes, filter_audit, language_model, lines, manifest, near_copies, passages,
                            toxicity, vector_search)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def digest(name: str):
    return F.sha2(F.col(name).cast("binary"), 256)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, without those in passages of 50 words that an earlier document has."""
    return passages.drop_repeats(read(spark, tables_dir, "documents"), ["doc_id"]) \
        .select("row.doc_id", "n_words", "n_removed", digest("kept_text").alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and the smallest id of its group of near copies."""
    return near_copies.group_near_copies(read(spark, tables_dir, "documents")) \
        .select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat 13 words of a test item, and whether they spoil it."""
    found = contamination.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of whole documents, with digests of the ids and of what they decode to."""
    return byte_pairs.encode_texts(read(spark, tables_dir, "documents"), ["doc_id"], byte_pairs.default_ranks()) \
        .select("row.doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's lines, without long ones that five documents or more have."""
    return lines.drop_shared_lines(read(spark, tables_dir, "documents"), ["doc_id"]) \
        .select("row.doc_id", "n_lines", "n_dropped", digest("kept_text").alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner products for every twentieth one, as integers of 1/64."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = read(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull() & finite) \
        .select("vec_id", F.transform(x, lambda v: F.floor(v * 64)).alias("vector"))
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity. A third of the labels is held out, to measure how good the scores are."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, labels.where(~held_out)), ["doc_id"])
    return scored.select("row.doc_id", "score", "evidence").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability by a language model, learned from six in seven of them."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    learned = language_model.learn(docs.where(~held_out))
    return language_model.score_texts(docs, learned).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(learned.vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, step by step in all their orders."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    failures = filter_audit.text_failures(F.coalesce("text", F.lit("")))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")) \
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    profiled = filter_audit.profiles(docs, failures).join(marks, "id", "left")
    return filter_audit.audit(profiled, "ABCDE", copies="E", marks=["good", "toxic"]) \
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def copied_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's bytes, without those in strings of 400 bytes that occur anywhere else."""
    return copied_bytes.drop_copied_bytes(read(spark, tables_dir, "documents"), ["doc_id"]) \
        .select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sealed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in the dataset's hash tree. A fifth of them are changed after sealing, to show that their proofs then fail."""
    docs = read(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = [F.translate("text", capitals, capitals.lower()) if f == "text" else F.col(f) for f in fields]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, manifest.leaf(*changed))
    sealed = manifest.seal(docs, fields, {"doc_id": F.col("doc_id"), "tampered": tampered})
    folded = manifest.fold(F.col("path"), F.coalesce("row.tampered", "leaf"))
    return sealed.select("row.doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")).cast("binary"), 256).alias("proof_sha256"), folded.alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
