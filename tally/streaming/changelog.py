"""Changelog tables: the rows each micro-batch changed, partitioned by batch id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.config import path_exists
from tally.operators.store import of_buckets, write_partitions

BATCH = "batch_id"


def write_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows; a replayed batch replaces its own partition only."""
    write_partitions(changes.withColumn(BATCH, F.lit(batch_id).cast("bigint")), path, BATCH)


def read_latest(
    spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], before: int | None = None, batch: DataFrame | None = None
) -> DataFrame | None:
    """Current value per key: the row of the latest batch (optionally only batches below ``before``).

    With ``batch``, a bucketed DataFrame, only the buckets that it touches are read.

    None when nothing has been written yet.
    """
    if not path_exists(spark, f"{path}/{BATCH}=*"):
        return None
    log = spark.read.parquet(path)
    if before is not None:
        log = log.filter(F.col(BATCH) < before)
    if batch is not None:
        log = of_buckets(log, batch)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_result(spark: SparkSession, path: str, schema: str, keys: int = 1, before: int | None = None) -> DataFrame:
    """Current value per key with the columns of ``schema``, whose first ``keys`` are the key; empty before the first write.

    With ``before``, only batches below it count.
    """
    empty = spark.createDataFrame([], schema)
    latest = read_latest(spark, path, empty.columns[:keys], empty.columns[keys:], before)
    return empty if latest is None else latest.select(empty.columns)
