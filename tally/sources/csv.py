"""Positional CSV scans: every field a nullable string, columns picked by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tally.operators.relational import drop_header_rows, select_rename


def scan_csv_columns(
    spark: SparkSession,
    path: str,
    positions: Sequence[int],
    names: Sequence[str],
    header_value: str | None = None,
    width: int | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV by position as strings and keep ``positions`` under ``names``.

    Nothing is inferred. When ``header_value`` is given, rows whose first selected column equals
    it are dropped, and so are rows where that column is NULL (the header rule of the loader the
    episode jobs share). ``options`` go to the CSV reader; for exports whose quoted fields hold
    doubled quotes or newlines pass ``escape='"'`` and ``multiLine='true'`` (a multi-line file
    cannot be split, so such exports should come as many files).
    """
    if len(positions) != len(names):
        raise ValueError("positions and names differ in length")
    width = width or (max(positions) + 1)
    schema = StructType([StructField(f"_c{i}", StringType(), True) for i in range(width)])
    frame = spark.read.schema(schema).options(**options).csv(path)
    picked = select_rename(frame, {f"_c{p}": n for p, n in zip(positions, names)})
    if header_value is not None:
        picked = drop_header_rows(picked, names[0], header_value)
    return picked


def scan_lexicon(spark: SparkSession, path: str, word_pos: int = 0, score_pos: int = 2) -> DataFrame:
    """Read a tab-separated lexicon as ``word, happiness_average, line_no`` (all but the order as strings).

    ``line_no`` is an increasing order key in file order (file name, split start, row within the
    split), so "the last listing wins" can be decided by a grouped ``max_by`` without ever
    gathering the lexicon in one place. No header is skipped; short rows get NULL fields.
    """
    width = max(word_pos, score_pos) + 1
    schema = StructType([StructField(f"_c{i}", StringType(), True) for i in range(width)])
    raw = spark.read.schema(schema).option("sep", "\t").option("quote", "").csv(path)
    order = F.struct(
        F.col("_metadata.file_name"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id()
    )
    return raw.select(
        F.col(f"_c{word_pos}").alias("word"),
        F.col(f"_c{score_pos}").alias("happiness_average"),
        order.alias("line_no"),
    )
