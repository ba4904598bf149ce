"""Module tables stored as Parquet, with their file order made explicit.

"First row per key" means first in file order, and Spark does not keep row
order through shuffles. Every module read therefore carries ``_pos``, a
sortable struct of (file, row index in that file) taken from the Parquet
scan's hidden metadata. It costs no extra pass and survives repartitioning. Of the
file's path it holds only the part that orders the table's files, as every row
carries it through joins and sorts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallakit.session import work_dir

POS = "_pos"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def telling_part(names: list[str]) -> tuple[int, int]:
    """(start, length) of the shortest part at one place that puts distinct names in their order."""
    ordered = sorted(set(names))
    shared = [len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])]
    return (min(shared), max(shared) + 1 - min(shared)) if shared else (0, 0)


def with_position(df: DataFrame) -> DataFrame:
    """Add ``_pos`` = (file, row index) to a Parquet scan.

    The file is the telling part of its name, or its path if files lie in several folders or have escaped names.
    """
    folders, names = zip(*(path.rsplit("/", 1) for path in df.inputFiles())) if df.inputFiles() else ((), ())
    file = F.col("_metadata.file_path")
    if len(set(folders)) <= 1 and not any("%" in name for name in names):
        start, length = telling_part(list(names))
        file = F.substring("_metadata.file_name", start + 1, length)
    pos = F.struct(
        file.alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return df.withColumn(POS, pos)


def read_table(spark: SparkSession, data_dir: str, name: str, *, position: bool = True) -> DataFrame:
    """Read one module (or any table) ``<data_dir>/<name>.parquet``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return with_position(df) if position else df


def written_table(df: DataFrame, name: str) -> DataFrame:
    """The table written as Parquet to a new folder of the shared work folder, and read back."""
    path = f"{work_dir(df.sparkSession, name)}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
