"""Landed documents read straight from JSON files.

Each file is one document whatever its line breaks, so files are read whole
(``wholetext``); the file name, modification time and length become the
landed-document columns. Spark's readers give no row for a file without bytes,
so those are taken from the folder's listing and added as empty documents: a
day whose download failed halfway is seen, and not mistaken for one that was
never requested.
"""

from __future__ import annotations

from datetime import datetime, timezone
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import flat_schema

DOCUMENT_COLUMNS = ["file_name", "fetched_at", "size_bytes", "body"]
LISTING = flat_schema("path string, file_name string, fetched_at timestamp, size_bytes bigint")


def as_documents(files: DataFrame) -> DataFrame:
    """Whole-text rows (with ``_metadata``) as landed documents."""
    return files.select(F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("fetched_at"),
                        F.col("_metadata.file_size").alias("size_bytes"),
                        F.col("value").alias("body"))


def _without_bytes(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """The files that ``listing`` found but, as they hold nothing, gives no row for."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    # as the listing writes paths: decoded, and file:/x for file:///x
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in listing.inputFiles()]
    names = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    rows = []
    for row in names.join(listing.select("path"), "path", "left_anti").toLocalIterator():
        path = hadoop.Path(row["path"])
        files = path.getFileSystem(conf)
        if files.exists(path):
            status = files.getFileStatus(path)
            at = datetime.fromtimestamp(status.getModificationTime() / 1000, timezone.utc)
            if status.getLen() == 0:
                rows.append((row["path"], row["path"].rsplit("/", 1)[1], at, 0))
    return spark.createDataFrame(rows, LISTING)


def list_files(spark: SparkSession, path: str, pattern: str = "*.json", recursive: bool = True,
               empty: bool | None = None) -> DataFrame:
    """The files under ``path`` as a table: ``path, file_name, fetched_at, size_bytes``.

    Hidden files (``_`` or ``.`` first) are left out, and a folder that does not
    exist has none. ``empty`` keeps just the files without bytes, or just those
    with some. Tasks look up the files with bytes, without reading them; of the
    others the driver asks for one at a time.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], LISTING)
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", recursive)
               .option("ignoreMissingFiles", True).load(path))
    if empty:
        return _without_bytes(spark, listing)
    filled = listing.select("path", F.substring_index("path", "/", -1).alias("file_name"),
                            F.col("modificationTime").alias("fetched_at"), F.col("length").alias("size_bytes"))
    return filled if empty is False else filled.unionByName(_without_bytes(spark, listing))


def empty_documents(spark: SparkSession, path: str, pattern: str = "*.json", recursive: bool = True) -> DataFrame:
    """The files without bytes under ``path`` as documents with an empty body."""
    return list_files(spark, path, pattern, recursive, empty=True).select(
        "file_name", "fetched_at", "size_bytes", F.lit("").alias("body"))


def scan_documents(spark: SparkSession, path: str, pattern: str = "*.json", recursive: bool = True) -> DataFrame:
    """Every file under ``path`` matching ``pattern`` as one document, files without bytes included."""
    files = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", recursive)
             .text(path, wholetext=True))
    return as_documents(files).unionByName(empty_documents(spark, path, pattern, recursive))
