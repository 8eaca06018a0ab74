"""Tables that are updated by merging batches, idempotently.

A store is a folder holding one or more Parquet datasets partitioned by ``version`` and a
``commits`` dataset listing ``(batch_id, version, base)``. A version counts only once its commit
row exists, and the commit row is written last, so a job lost halfway leaves an uncommitted
partition that the next attempt overwrites (dynamic partition overwrite). A batch whose id is
already committed is skipped, so applying the same batch twice changes nothing.

A version is either a snapshot (``base`` equals the version: it holds the whole table) or a
delta on top of the snapshot ``base`` (the table is then the versions ``base`` .. ``version``
read together, merged on read by the caller).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.config import path_exists

COMMITS = "commits"
BUCKET = "bucket"
BUCKETS = 16


def with_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add the bucket that rows of a key are stored in, so that a small batch reads only the buckets it touches."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))


def of_buckets(df: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of a stored, bucketed table in the buckets of ``batch``; the others are not read."""
    touched = [row[0] for row in batch.select(BUCKET).distinct().collect()]  # at most ``BUCKETS``
    return df.filter(F.col(BUCKET).isin(touched))


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` by ``column``, and by bucket if it has one, replacing only the partitions that it has rows for."""
    by = [c for c in (column, BUCKET) if c in df.columns]
    if BUCKET in by:
        df = df.repartition(BUCKETS, BUCKET)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The dataset at ``path``, or None when nothing was written there; a damaged one is an error."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


def current_version(spark: SparkSession, store: str) -> int | None:
    """The latest committed version, or None for an empty store."""
    commits = _read(spark, f"{store}/{COMMITS}")
    if commits is None:
        return None
    return commits.agg(F.max("version")).first()[0]


def is_applied(spark: SparkSession, store: str, batch_id: str) -> bool:
    """True when a commit for ``batch_id`` exists."""
    commits = _read(spark, f"{store}/{COMMITS}")
    return commits is not None and commits.filter(F.col("batch_id") == batch_id).limit(1).count() > 0


def read_dataset(spark: SparkSession, store: str, dataset: str, version: int | None = None) -> DataFrame:
    """Rows of ``dataset`` at ``version`` (default: the latest committed one)."""
    version = current_version(spark, store) if version is None else version
    if version is None:
        raise ValueError(f"store {store} has no committed version")
    return spark.read.parquet(f"{store}/{dataset}").filter(F.col("version") == version).drop("version")


def base_version(spark: SparkSession, store: str, version: int) -> int:
    """The snapshot version that ``version`` builds on (itself for a snapshot)."""
    commits = spark.read.parquet(f"{store}/{COMMITS}")
    row = commits.filter(F.col("version") == version).select("base").first()
    return version if row is None or row["base"] is None else row["base"]


def read_history(spark: SparkSession, store: str, dataset: str, version: int | None = None) -> DataFrame:
    """Rows of ``dataset`` from its base snapshot up to ``version`` (default: latest), with ``version``."""
    version = current_version(spark, store) if version is None else version
    if version is None:
        raise ValueError(f"store {store} has no committed version")
    base = base_version(spark, store, version)
    return spark.read.parquet(f"{store}/{dataset}").filter(F.col("version").between(base, version))


def commit(
    spark: SparkSession,
    store: str,
    datasets: dict[str, DataFrame],
    batch_id: str,
    version: int,
    base: int | None = None,
) -> None:
    """Write ``datasets`` as ``version`` and then record the commit (a snapshot unless ``base`` is given)."""
    for name, frame in datasets.items():
        write_partitions(frame.withColumn("version", F.lit(version)), f"{store}/{name}", "version")
    base = version if base is None else base
    marker = spark.createDataFrame([(batch_id, version, base)], "batch_id string, version int, base int")
    marker.write.mode("append").parquet(f"{store}/{COMMITS}")


def apply_batch(
    spark: SparkSession,
    store: str,
    batch_id: str,
    build: Callable[[dict[str, DataFrame] | None], dict[str, DataFrame]],
    datasets: tuple[str, ...],
) -> int:
    """Merge one batch into the store unless it was applied before; returns the current version.

    ``build`` receives the latest datasets (None for an empty store) and returns the new ones.
    """
    if is_applied(spark, store, batch_id):
        return current_version(spark, store)
    version = current_version(spark, store)
    current = None if version is None else {name: read_dataset(spark, store, name, version) for name in datasets}
    new_version = 0 if version is None else version + 1
    commit(spark, store, build(current), batch_id, new_version)
    return new_version
