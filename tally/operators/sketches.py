"""Bounded-memory frequency summaries."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(column: str, log_size: int = 14) -> Column:
    """Estimated number of distinct values, from a sketch of at most ``2 ** log_size`` cells; small numbers are exact."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, log_size))


def _misra_gries(column: str, counters: int, k: int):
    """Per-partition Misra-Gries summary keeping at most ``counters`` items, and the ``k`` smallest items with weight 0.

    Each kept count underestimates the item's count in the partition by at most
    ``partition_size / (counters + 1)``; every item more frequent than that is kept.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, smallest = pd.Series(dtype="int64"), []
        for batch in batches:
            smallest = sorted({*smallest, *batch[column].unique()})[:k]
            kept = kept.add(batch[column].value_counts(), fill_value=0)
            if len(kept) > counters:
                cut = kept.nlargest(counters + 1).iloc[-1]
                kept = kept[kept > cut] - cut
        kept = kept.reindex(kept.index.union(smallest), fill_value=0)
        if len(kept):
            yield pd.DataFrame({"item": kept.index.astype(str), "weight": kept.to_numpy(dtype="int64")})

    return summarize


def heavy_hitters(df: DataFrame, column: str, k: int = 100, counters: int = 2000) -> DataFrame:
    """The ``k`` most frequent values of ``column`` with exact counts: ``rank, <column>, n``.

    Pass 1 builds a Misra-Gries summary of at most ``counters`` items in every partition
    (bounded memory per task) and merges them; its top ``counters`` items are candidates, a
    superset of every value occurring more than ``total / (counters + 1)`` times. Pass 2 counts
    only the candidates exactly, against a broadcast list whose length is at most ``counters + k``.
    The ``k`` smallest values are always candidates, so that ``k`` rows come back even if all are equally frequent.
    Ranks follow the exact count, ties by value in code-point order. A value whose count is
    below ``total / (counters + 1)`` can be missed only when fewer than ``k`` values exceed it
    by that margin.
    """
    values = df.select(F.col(column).alias("item")).filter(F.col("item").isNotNull())
    summaries = values.mapInPandas(_misra_gries("item", counters, k), "item string, weight long")
    merged = summaries.groupBy("item").agg(F.sum("weight").alias("weight"))
    heaviest = merged.orderBy(F.col("weight").desc(), F.col("item").asc()).limit(counters)
    candidates = heaviest.union(merged.orderBy("item").limit(k)).select("item").distinct()
    exact = values.join(F.broadcast(candidates), "item", "left_semi").groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("item").asc()]
    top = exact.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        F.col("item").alias(column),
        "n",
    )
