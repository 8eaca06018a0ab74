"""Generic relational operators: keyed de-duplication, keyed top-1, ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_aggregates(frames: Sequence[DataFrame], key: str | Sequence[str]) -> DataFrame:
    """Aligns separately computed per-key tables in one row per key present in all of them.

    Chained inner joins on ``key``; a key missing from any table is absent. Prefer one grouped
    aggregate with several functions when the tables come from the same input: that reads the
    input once instead of once per table.
    """
    if not frames:
        raise ValueError("no tables to align")
    out = frames[0]
    for frame in frames[1:]:
        out = out.join(frame, key, "inner")
    return out


def drop_header_rows(df: DataFrame, col: str, header_value: str) -> DataFrame:
    """Drops rows where ``col`` equals the header text, and rows where it is NULL."""
    return df.filter(F.col(col) != F.lit(header_value))


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Projects the columns named by the keys of ``mapping`` under the names of its values."""
    return df.select([F.col(old).alias(new) for old, new in mapping.items()])


def filter_category(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (case and blanks matter)."""
    return df.filter(F.col(col) == F.lit(value))


def pack_record(df: DataFrame, key: str, fields: Sequence[str], name: str = "record") -> DataFrame:
    """``key, record``: the listed fields packed into one struct column, in the given order."""
    return df.select(key, F.struct(*fields).alias(name))


def distinct_copies(df: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()) -> DataFrame:
    """``keys`` and ``columns`` of each key once, for inputs whose rows equal in ``keys`` are copies.

    Because copies agree on every column, a plain ``distinct`` over the needed columns removes
    them. It plans as a hash aggregate with a map-side partial step, unlike a key-only
    ``dropDuplicates`` that must carry the other columns through a sort-based ``first()``.
    Project only what the analysis needs: every listed column is part of the shuffled key.
    """
    return df.select(*keys, *[c for c in columns if c not in keys]).distinct()


def argmax_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tie_break: str,
) -> DataFrame:
    """The one row per key with the largest ``value``; ties go to the smallest ``tie_break``.

    Expressed as a ranked window limited to one row: Spark inserts a partial per-partition
    limit before the shuffle, so even a key present in every input partition sends at most
    one row per partition across the network.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(value).desc(), F.col(tie_break).asc())
    return df.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1).drop("_rank")


def first_rows(df: DataFrame, order_by: Sequence[Column], n: int = 20, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered 1.. in ``rank_col``.

    Spark computes a top-``n`` in every partition and merges them, so no task holds more than
    ``n`` rows per partition; the numbering runs over those ``n`` rows only.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def category_counts(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    categories: dict[str, str],
    total: str = "count",
) -> DataFrame:
    """Per key: the row count and one count per listed category value (exact, case-sensitive).

    ``categories`` maps output column names to the category value they count. A missing
    category counts 0.
    """
    aggs = [F.count(F.lit(1)).alias(total)]
    aggs += [F.count_if(F.col(col) == F.lit(v)).alias(name) for name, v in categories.items()]
    return df.groupBy(*keys).agg(*aggs)
