"""Helpers the text operators share: reading documents, and tables between steps."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.workspace import run_folder

# ASCII white space: the only characters that separate words.
SPACES = r"[\x20\x09-\x0D]+"

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark judges a stored table by its compressed size. Hashes and counts grow
# many times over in memory, so only really small tables are broadcast unasked.
_BROADCAST = ("spark.sql.autoBroadcastJoinThreshold", "256k")


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session setting for the block, then put the old value back."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder that all executors share, and read it back.

    This cuts the lineage: a lost executor costs its own tasks only. Shuffle
    files of the write are freed as soon as it ends, so the steps of a job
    don't add up on local disks. Python functions in `df` get batches of about
    8 MB, however long the texts are.
    """
    folder = run_folder(df.sparkSession, name)
    return _written(df, folder)


@contextmanager
def briefly_stored(df: DataFrame, name: str):
    """A table like that of `stored` for the block, whose end removes its files."""
    spark = df.sparkSession
    folder = run_folder(spark, name)
    try:
        yield _written(df, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _written(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    with (session_setting(spark, _FREE_SHUFFLES, "true"),
          session_setting(spark, _BATCH_BYTES, str(8 << 20)),
          session_setting(spark, *_BROADCAST)):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def in_written_order(docs: DataFrame, *columns: str) -> DataFrame:
    """`columns` of a table read from Parquet, in the order in which its rows were written.

    Spark reads large files first. The number in a file's name and the row's
    place in the file restore the order. Tables that don't come from files
    keep the order they have.
    """
    try:
        origin = docs.metadataColumn("_metadata")
        placed = docs.select(*columns, origin["file_name"].alias("_file"),
                             origin["row_index"].alias("_row"))
        placed.schema  # finds out whether there are such columns
    except AnalysisException:
        return docs.select(*columns)
    number = F.regexp_extract("_file", r"^part-(\d+)", 1).try_cast("bigint")
    return placed.orderBy(number, "_file", "_row").select(*columns)


def clean_name(df: DataFrame, stem: str) -> str:
    """`stem`, or the first `stem_N` that is no column of `df` (in any case)."""
    taken = {c.lower() for c in df.columns}
    name, n = stem, 0
    while name.lower() in taken:
        n += 1
        name = f"{stem}_{n}"
    return name


def is_held_out(doc_id: Column) -> Column:
    """One document in five, chosen by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
