"""Incremental ingestion of module files with Structured Streaming.

A module folder is read as a file stream with a fixed all-text schema (no inference, so a late file
can never change the types). The first row of every key, in arrival order (file name, then row index
within the file), is kept in the state of a streaming aggregate. That state is partitioned by key and
lives in RocksDB on the executors, with changes saved to the checkpoint: a batch looks up its own keys
only and never reads what earlier batches stored, so its cost does not grow with the history.

A batch writes the keys it brought to ``<table>/batch_id=<id>`` with dynamic partition overwrite. A
batch replayed after a crash starts from the same state and rewrites the same partition, so a restart
from the checkpoint neither loses nor repeats rows.

Stream files must be named so that their lexicographic order is the arrival order (for example a
zero-padded sequence number).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallakit.functions.geo import geo_labels
from tallakit.functions.text import normalize_key
from tallakit.operators.clean import clean_rows, module_keys

BATCH = "batch_id"
ARRIVAL = "_pos"
#: Keys and rows seen so far are kept on disk; a checkpoint saves the changes of a batch, not the whole state.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def text_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


def module_stream(spark: SparkSession, folder: str, columns: Sequence[str], files_per_batch: int = 1) -> DataFrame:
    """A stream of Parquet module files with every column as text and an arrival position."""
    stream = (spark.readStream.schema(text_schema(columns))
              .option("maxFilesPerTrigger", files_per_batch).parquet(folder))
    return stream.withColumn(ARRIVAL, F.struct(F.col("_metadata.file_name").alias("file"),
                                               F.col("_metadata.row_index").alias("row")))


def first_arrivals(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For every key (null included) its first row, given out once: by the batch that brought it."""
    values = [c for c in stream.columns if c not in (*keys, ARRIVAL)]
    # the same instant for all rows of a batch, also when the batch is replayed
    timed = stream.withColumn("_batch", F.current_timestamp())
    first = timed.groupBy(*keys).agg(F.min_by(F.struct("_batch", *values), ARRIVAL).alias("_first"),
                                     F.max_by("_batch", ARRIVAL).alias("_last"))
    brought = first.where(F.col("_first._batch") == F.col("_last"))
    return brought.select(*[F.col(c) if c in keys else F.col(f"_first.{c}") for c in stream.columns if c != ARRIVAL])


def _has_batches(spark: SparkSession, table: str) -> bool:
    """True when the table folder holds at least one committed ``batch_id=`` partition."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return False
    return any(st.getPath().getName().startswith(f"{BATCH}=") for st in fs.listStatus(root))


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(table))


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every batch of the files present at start to ``handle``. The session's own settings stay as they are."""
    conf = stream.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            conf.set(name, value)
        query = (stream.writeStream.outputMode("update").foreachBatch(handle)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
    query.awaitTermination()


def ingest_module(spark: SparkSession, folder: str, columns: Sequence[str], prefix: str, keys: Sequence[str],
                  table: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Clean and deduplicate every available module file into ``table``; resumable from ``checkpoint``.

    Runs until the files present at start are processed, then returns the stored table without the
    batch column.
    """
    cleaned = clean_rows(module_stream(spark, folder, columns, files_per_batch), prefix)
    _run(first_arrivals(cleaned, module_keys(keys)), lambda batch, batch_id: _write_batch(batch, table, batch_id), checkpoint)
    return spark.read.parquet(table).drop(BATCH)


def household_geo_counts(spark: SparkSession, folder: str, columns: Sequence[str], counts_table: str,
                         checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Running households per department from a stream of household interviews.

    A household counts once, in the department of its first arrival; repeats and revisits in later
    files change nothing. After each batch the counts table gets a new snapshot: the previous snapshot
    plus the batch's new households (one row per department, a size fixed by the department list).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        total = batch.groupBy("departamento").agg(F.count(F.lit(1)).alias("registros"))
        if _has_batches(session, counts_table):
            snaps = session.read.parquet(counts_table).filter(F.col(BATCH) < batch_id)
            last = snaps.agg(F.max(BATCH)).first()[0]
            if last is not None:
                total = snaps.filter(F.col(BATCH) == last).drop(BATCH).unionByName(total).groupBy("departamento").agg(
                    F.sum("registros").alias("registros"))
        _write_batch(total, counts_table, batch_id)

    interviews = module_stream(spark, folder, columns, files_per_batch).select(
        normalize_key("hhid").alias("HHID"), geo_labels("ubigeo")["departamento"].alias("departamento"), ARRIVAL)
    _run(first_arrivals(interviews.filter(F.col("HHID").isNotNull()), ["HHID"]), handle, checkpoint)
    snaps = spark.read.parquet(counts_table)
    last = snaps.agg(F.max(BATCH)).first()[0]
    return snaps.filter(F.col(BATCH) == last).select("departamento", F.col("registros").cast("long"))
