"""Text-file scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.config import path_exists


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file directly in ``path`` (or of the file ``path``).

    Columns ``file_name`` (the base name) and ``line`` (without its terminator; an empty line
    gives an empty string). Subfolders, whatever their names, and names starting with ``_`` or ``.`` are skipped.
    """
    return _top_level_lines(spark, path).select(_base_name(F.col("_metadata.file_name")).alias("file_name"), F.col("value").alias("line"))


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line``: like :func:`scan_text_lines` with the line's 1-based place in its file.

    Large files are read in splits by several tasks. A line's number is its place in its split plus the lines of the
    splits before it, which a first pass counts; only one row per split is gathered for that.
    """
    place = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split")]
    rows = _top_level_lines(spark, path).select(*place, _base_name(F.col("_metadata.file_name")).alias("file_name"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    splits = rows.groupBy("path", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return rows.join(starts, ["path", "split"]).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def _base_name(encoded: F.Column) -> F.Column:
    """Undo the URI escaping of ``_metadata`` paths and names (``b c`` is reported as ``b%20c``).

    A literal ``+`` is protected first, since URL decoding would turn it into a space.
    """
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def scan_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file directly inside ``folder``: columns ``file`` and ``line``.

    Files in subfolders are skipped, as are names starting with ``_`` or ``.``.
    """
    return scan_text_lines(spark, folder).withColumnRenamed("file_name", "file")


def _top_level_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the file ``path``, or of the visible files directly inside the folder ``path``.

    A folder is listed recursively so that a subfolder named like a partition (``year=2019``) cannot switch on partition
    discovery and hide the top-level files. Nested files are then dropped by their parent folder; that filter only reads
    file metadata, so Spark prunes them before reading. Spark never lists files that are still being copied, so
    these are an error rather than a silent gap.
    """
    if path_exists(spark, f"{path}/[!._]*._COPYING_"):
        raise ValueError(f"A file in {path} is still being copied (._COPYING_)")
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    parent_uri = F.regexp_extract(F.col("_metadata.file_path"), "^(.*)/[^/]*$", 1)
    parent = _base_name(F.regexp_replace(parent_uri, "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", ""))
    own, is_folder = _qualified_path(spark, path)
    return lines.filter((parent == F.lit(own)) & ~_base_name(F.col("_metadata.file_name")).rlike("^[_.]")) if is_folder else lines


def _qualified_path(spark: SparkSession, folder: str) -> tuple[str, bool]:
    """The absolute, unescaped path part of ``folder`` after qualification by its file system, and whether it is a folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(path).toUri().getPath().rstrip("/"), files.getFileStatus(path).isDirectory()
