"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as Parquet
and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallakit.llm import mixing, neardup, packing, quality, secrets
from tallakit.llm.common import documents, stored
from tallakit.llm.jobs import tokenizer_path
from tallakit.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    labels = read_table(spark, data_dir, "labels", position=False)
    rules = quality.learn_rules(quality.labelled_documents(docs, labels))
    return quality.judge(docs, rules).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return neardup.without_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blank out secrets in the texts."""
    return secrets.redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token windows ready for training."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the result of the last one."""
    docs = documents(spark, data_dir, *COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
