"""Text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """Write one text line per row into the folder ``path`` (one part file per partition)."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_sorted_single_file(df: DataFrame, path: str, key: str, column: str = "line") -> None:
    """Write all rows as one text file in ascending ``key`` order, replacing earlier output.

    One task sorts and writes everything; :func:`write_range_files` is the form for large tables.
    """
    ordered = df.orderBy(F.col(key).asc()).select(F.col(column).alias("value"))
    ordered.coalesce(1).write.mode("overwrite").text(path)


def write_range_files(df: DataFrame, path: str, key: str, num_files: int, column: str = "line") -> None:
    """Write ``num_files`` text files, each sorted by ``key`` and covering its own key range.

    Part files come out in range order, so reading them in file-name order yields all lines in
    ascending ``key`` order. The write runs in ``num_files`` parallel tasks.
    """
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    ranged = df.repartitionByRange(num_files, F.col(key).asc()).sortWithinPartitions(key)
    ranged.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_keyed_json(stats: DataFrame, key: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``"KEY"<TAB>{"max": .., "avg": .., "min": ..}`` lines, one per row, into ``path``."""
    from tally.plans.readings import keyed_json_lines

    write_lines(keyed_json_lines(stats, key), path, mode=mode)


def write_word_index(top: DataFrame, path: str, num_files: int = 1) -> None:
    """Write a ``word, file, n`` index as ``word<TAB> <file, n>`` lines in word order, replacing ``path``.

    One file by default; with ``num_files`` > 1, that many range-ordered sorted files.
    """
    from tally.plans.words import word_index_lines

    lines = word_index_lines(top)
    if num_files == 1:
        write_sorted_single_file(lines, path, "word")
    else:
        write_range_files(lines, path, "word", num_files)
