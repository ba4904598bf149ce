"""Small pieces the operators share: table reading, word splitting, stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallakit.session import work_dir
from tallakit.sources.tables import read_table

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Columns of the documents table."""
    return read_table(spark, data_dir, "documents", position=False).select(*columns)


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z in lower case. Null has none."""
    # On bytes, lower() and split() know ASCII letters and ASCII white space only.
    return (text or "").encode("utf-8", "replace").lower().split()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so later steps survive a lost executor."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder_of_id(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: a stable way to hold rows out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def whole_row(df: DataFrame, alias: str = "row") -> Column:
    """All columns as one struct, so that working columns beside it can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(alias)
