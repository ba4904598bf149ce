"""The operators applied to the tables of a data folder, each as a job of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallakit.llm import audit, html, language, mixing, neardup, negatives, packing, passages, quality, scoring, secrets, topk, toxicity
from tallakit.llm.common import documents, remainder_of_id
from tallakit.sources.tables import read_table


def tokenizer_path() -> str:
    """The ranks of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1024 tokens, with a checksum of their ids."""
    pieces = packing.pack(documents(spark, data_dir, "doc_id", "text"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those, and all spans as text."""
    found = secrets.find_secrets(documents(spark, data_dir, "doc_id", "text"))

    def count(kind: str) -> Column:
        number = secrets.KINDS.index(kind)
        return F.size(F.filter("known", lambda s: s.kind == number)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.as_text(F.col("known")).cast("binary"), 256).alias("base_sha256"),
                        secrets.as_text(F.col("spans")).alias("spans"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it, with the rule that rejects it."""
    docs = documents(spark, data_dir, "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", position=False)
    judged = quality.judge(docs, quality.learn_rules(quality.labelled_documents(docs, labels)))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by two-word shingles; the smallest id of a group is kept."""
    found = neardup.near_duplicates(documents(spark, data_dir, "doc_id", "text"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words every document gives to the mix of all sources, in the order of first use."""
    mixed = mixing.mix(documents(spark, data_dir, "doc_id", "text", "source"), carry=["doc_id"])
    first = F.get("positions", F.lit(0)).alias("position")
    return (mixed.select("row.doc_id", "size", "source_size", "target", "taken", first)
            .repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    found = html.extract(read_table(spark, data_dir, "pages", position=False))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; every seventh id or so is held out of training."""
    held_out = remainder_of_id("doc_id", 7) == 2
    scored = scoring.score(documents(spark, data_dir, "doc_id", "text"), ~held_out)
    return scored.withColumn("held_out", held_out)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out of training."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    held_out = remainder_of_id("doc_id", 5) == 0
    model = language.learn(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).withColumn("held_out", held_out)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most similar to every fiftieth one, among all."""
    vectors = read_table(spark, data_dir, "embeddings", position=False)
    return topk.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of training."""
    docs = documents(spark, data_dir, "doc_id", "text")
    held_out = remainder_of_id("doc_id", 3) == 1
    labels = read_table(spark, data_dir, "labels", position=False).where(~held_out)
    scored = toxicity.score(docs, toxicity.learn(toxicity.labelled_documents(docs, labels)))
    return scored.withColumn("held_out", held_out).withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, at every step of every order."""
    docs = documents(spark, data_dir, "doc_id", "text", "source")
    return audit.filter_audit(docs, read_table(spark, data_dir, "labels", position=False))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector for each of its five positives.

    Every seventh label is moved on by one first, so that training meets some wrong labels.
    """
    vectors = read_table(spark, data_dir, "embeddings", position=False)
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses because 35 words around them recur, with a digest of what is left."""
    left = passages.without_repeats(documents(spark, data_dir, "doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
