"""CSV and JSON readers and writers for raw modules and published tables.

Raw modules are read with every cell as text, since codes and keys carry
meaningful leading zeros and padding. Writers never trim cells. A gzip copy
is only trusted after a full read, because a truncated gzip file fails only
when its end is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallakit.functions.text import clean_header, strip_cell
from tallakit.operators.columns import MissingColumnsError

POS = "_pos"
_READ = {"header": "true", "inferSchema": "false", "encoding": "UTF-8", "ignoreCorruptFiles": "false",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}
_WRITE = {"header": "true", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false"}


def _reader(spark: SparkSession):
    r = spark.read
    for k, v in _READ.items():
        r = r.option(k, v)
    return r


def scan_csv_strings(spark: SparkSession, path: str, with_position: bool = True) -> DataFrame:
    """Every cell as text; header names without BOM or edge white space; empty fields null.

    ``_pos`` records file order: (file, block start, row id within the task);
    the row id increases in read order inside each block.
    """
    df = _reader(spark).csv(path)
    df = df.toDF(*[clean_header(c) for c in df.columns])
    if not with_position:
        return df
    pos = F.struct(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("row"))
    return df.withColumn(POS, pos)


def scan_csv_projected(spark: SparkSession, path: str, columns: Sequence[str], strict: bool = True) -> DataFrame:
    """Only the named columns, as text and in request order.

    Strict mode fails naming every absent column; lenient mode skips them.
    The CSV scan itself prunes the unrequested columns.
    """
    df = scan_csv_strings(spark, path, with_position=False)
    missing = [c for c in columns if c not in df.columns]
    if missing and strict:
        raise MissingColumnsError(missing)
    return df.select(*[F.col(f"`{c}`") for c in columns if c in df.columns])


def scan_csv_inferred(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """A processed table: trimmed headers and text cells, listed columns cast to their types.

    Keys must be listed as ``string`` so they are never read as numbers.
    """
    df = scan_csv_strings(spark, path, with_position=False)
    out = []
    for c in df.columns:
        cell = F.nullif(strip_cell(F.col(f"`{c}`")), F.lit(""))
        t = types.get(c, "string")
        out.append((cell if t == "string" else cell.try_cast(t)).alias(c))
    return df.select(*out)


def sink_csv(df: DataFrame, path: str, compression: str | None = None, mode: str = "ignore") -> str:
    """Header CSV, plain or gzip, cells untouched; mode ``ignore`` keeps an existing output."""
    w = df.write.mode(mode)
    for k, v in _WRITE.items():
        w = w.option(k, v)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)
    return path


def written_csv(df: DataFrame, path: str) -> DataFrame:
    """The table written as a new header CSV and read back with its own column types."""
    sink_csv(df, path, mode="error")
    return scan_csv_inferred(df.sparkSession, path, dict(df.dtypes))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A written CSV read back with every column as text (empty fields null)."""
    return scan_csv_strings(spark, path, with_position=False)


def read_gzip_fallback(spark: SparkSession, gzip_path: str, plain_path: str,
                       reader=read_csv_text, rows: int | None = None) -> DataFrame:
    """Rows of the gzip copy when it reads completely, else of the plain copy.

    ``source_file`` names the copy used. The gzip copy is validated by a full
    read; a missing, unfinished or corrupt copy, and one that doesn't hold ``rows``
    rows, falls back, and no readable copy fails.
    """
    errors = []
    for path in (gzip_path, plain_path):
        try:
            df = reader(spark, path)
            found = df.count()
            if not path_complete(spark, path) or rows not in (None, found):
                raise ValueError(f"incomplete: {found} rows")
        except Exception as exc:  # unreadable, missing or truncated copy
            errors.append(f"{path}: {type(exc).__name__}")
            continue
        return df.withColumn("source_file", F.lit(path))
    raise FileNotFoundError("no readable source: " + "; ".join(errors))


def sink_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """A small result (a manifest or model metadata) as one UTF-8 JSON file."""
    df.coalesce(1).write.mode(mode).option("encoding", "UTF-8").option("ignoreNullFields", "false").json(path)
    return path


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("encoding", "UTF-8").json(path)


def path_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark output folder was fully committed (has ``_SUCCESS``)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _located(spark, path)
    return bool(fs.exists(hpath))


def path_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files of a folder."""
    hpath, fs = _located(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    hpath, fs = _located(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def _located(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
