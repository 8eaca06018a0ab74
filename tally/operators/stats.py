"""Correlation and regression operators built on Spark's one-pass aggregates.

Every coefficient comes out of a single global aggregate: Spark combines per-partition partial
co-moments, so the cost is one scan and one tiny shuffle regardless of row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pearson_parts(y: Column, x: Column) -> tuple[Column, Column]:
    """(r, n) over rows where both are non-NULL; r is NULL when n < 2 or a column is constant."""
    y, x = y.cast("double"), x.cast("double")
    spread = F.regr_sxx(y, x) * F.regr_syy(y, x)
    # least/greatest skip NULLs, so the clamp stays inside the guard.
    r = F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.regr_sxy(y, x) / F.sqrt(spread))))
    return r, F.regr_count(y, x).cast("bigint")


def pearson(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Sample Pearson correlation of ``target`` with each feature: ``feature, pearson_r, n``.

    Pairs with a NULL are skipped per feature; ``n`` is the number of pairs used. All features
    are computed in one pass.
    """
    cells = []
    for name in features:
        r, n = pearson_parts(F.col(target), F.col(name))
        cells.append(F.struct(F.lit(name).alias("feature"), r.alias("pearson_r"), n.alias("n")))
    return df.agg(F.array(*cells).alias("_rows")).select(F.inline("_rows"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair of ``columns`` in the given order, in one pass.

    ``feature_a, feature_b, pearson_r, n`` with ``feature_a`` listed before ``feature_b``.
    """
    cells = []
    for i, a in enumerate(columns):
        for b in columns[i + 1 :]:
            r, n = pearson_parts(F.col(a), F.col(b))
            cells.append(
                F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), r.alias("pearson_r"), n.alias("n"))
            )
    return df.agg(F.array(*cells).alias("_rows")).select(F.inline("_rows"))


def _running_counts(keys: Sequence[str], value: str):
    """For a range partition sorted by (keys, value): rows below each value, per key, in this partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        carry: dict = {}
        for batch in batches:
            if batch.empty:
                continue
            counts = batch["_c"].to_numpy(dtype="int64")
            group = batch[list(keys)].astype(str).agg("\x1f".join, axis=1) if keys else pd.Series("", index=batch.index)
            within = pd.Series(counts, index=batch.index).groupby(group.to_numpy()).cumsum().to_numpy() - counts
            start = group.map(lambda g: carry.get(g, 0)).to_numpy(dtype="int64")
            for g, total in pd.Series(counts).groupby(group.to_numpy()).sum().items():
                carry[g] = carry.get(g, 0) + int(total)
            out = batch.copy()
            out["_before"] = within + start
            out["_part"] = part
            yield out

    return run


def average_rank_table(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., value, rank``: the average rank (from 1, ties sharing the mean) of each distinct value per key.

    Runs without a single-task sort: distinct values with their multiplicities are range
    partitioned on (key, value) and sorted in parallel; each partition counts the rows below
    each value locally, and a table with one row per (partition, key) supplies the offsets,
    so no task ever holds more than its own range. ``value`` must not be NULL.
    """
    keys = list(by)
    counts = df.groupBy(*keys, F.col(value).cast("double").alias(value)).agg(F.count(F.lit(1)).alias("_c"))
    key_types = ", ".join(f"{k} {t}" for k, t in counts.dtypes if k in keys)
    schema = (key_types + ", " if key_types else "") + f"{value} double, _c long, _before long, _part int"
    local = (
        counts.repartitionByRange(*keys, value)
        .sortWithinPartitions(*keys, value)
        .mapInPandas(_running_counts(keys, value), schema)
    )
    # One row per (range partition, key): at most the number of keys plus the number of
    # partitions, since each partition holds one contiguous range of (key, value).
    sizes = local.groupBy("_part", *keys).agg(F.sum("_c").alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *keys, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    if not keys:
        offsets = F.broadcast(offsets)
    return local.join(offsets, ["_part", *keys]).select(
        *keys, value, (F.col("_offset") + F.col("_before") + (F.col("_c") + 1) / 2.0).alias("rank")
    )


def average_rank(df: DataFrame, value: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``out``, the average rank of ``value`` (within each ``by`` key); see :func:`average_rank_table`."""
    ranks = average_rank_table(df, value, by).withColumnRenamed(value, "_v").withColumnRenamed("rank", out)
    keys = list(by)
    cond = [F.col(value).cast("double") == F.col("_v")] + [df[k] == ranks[k] for k in keys]
    joined = df.join(ranks, cond)
    for k in keys:
        joined = joined.drop(ranks[k])
    return joined.drop("_v")


def spearman_by(df: DataFrame, key: str, y: str, x: str) -> DataFrame:
    """Spearman rank correlation of ``y`` and ``x`` per ``key`` over rows with no NULL.

    ``key, spearman_r, n``: the Pearson correlation of the two average-rank columns. All keys
    are ranked together in two range-partitioned passes, one per column.
    """
    pairs = df.select(key, F.col(y).cast("double").alias("_y"), F.col(x).cast("double").alias("_x")).dropna()
    ry = average_rank_table(pairs, "_y", [key]).withColumnRenamed("rank", "_ry")
    rx = average_rank_table(pairs, "_x", [key]).withColumnRenamed("rank", "_rx")
    ranked = pairs.join(ry, [key, "_y"]).join(rx, [key, "_x"])
    r, n = pearson_parts(F.col("_ry"), F.col("_rx"))
    return ranked.groupBy(key).agg(r.alias("spearman_r"), n.alias("n"))


def spearman(df: DataFrame, target: str, feature: str) -> DataFrame:
    """Spearman rank correlation of ``target`` and ``feature``: ``feature, spearman_r, n``."""
    tagged = df.select(F.lit(feature).alias("feature"), target, feature)
    return spearman_by(tagged, "feature", target, feature)


def least_squares_moments(df: DataFrame, target: str, features: Sequence[str]) -> dict:
    """Count, means and population co-moments of complete rows, in one aggregate pass.

    The result is one small row whatever the input size.
    """
    names = [target, *features]
    complete = df.select([F.col(c).cast("double").alias(c) for c in names]).dropna()
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"mean_{i}") for i, c in enumerate(names)]
    for i, a in enumerate(names):
        for j in range(i, len(names)):
            aggs.append(F.covar_pop(a, names[j]).alias(f"cov_{i}_{j}"))
    return complete.agg(*aggs).first().asDict()


def solve_least_squares(moments: dict, num_features: int, rcond: float = 1e-10) -> list[float] | None:
    """Intercept and coefficients from :func:`least_squares_moments`, or None when not identifiable.

    Solves the centered normal equations on the correlation scale; a design with fewer rows than
    terms, a constant feature or collinear features gives None.
    """
    n = moments["n"]
    k = num_features
    if n is None or n < k + 1:
        return None
    size = k + 1
    cov = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            cov[i, j] = cov[j, i] = moments[f"cov_{i}_{j}"]
    sxx, sxy = cov[1:, 1:], cov[1:, 0]
    scale = np.sqrt(np.diag(sxx))
    if np.any(~np.isfinite(scale)) or np.any(scale <= 0):
        return None
    corr = sxx / np.outer(scale, scale)
    eig = np.linalg.eigvalsh(corr)
    if eig.min() <= rcond * max(eig.max(), 1.0):
        return None
    beta = np.linalg.solve(corr, sxy / scale) / scale
    means = np.array([moments[f"mean_{i}"] for i in range(size)])
    intercept = means[0] - float(beta @ means[1:])
    return [float(intercept), *map(float, beta)]


def bootstrap_correlations(pairs: DataFrame, key: str, row: str, y: str, x: str, draws: int = 2000, level: float = 0.95) -> DataFrame:
    """``key, pearson_r, low, high, n``: Pearson correlation per key with a bootstrap confidence interval.

    Every row takes part in each draw 0, 1, 2 or more times, as often as a Poisson number with mean 1 says, so that all draws are
    made in one pass and summed before the shuffle. The numbers come from a hash of ``row``, which names the rows of a
    key, so a repeated task makes the same ones. Draws in which a column is constant are left out.
    """
    pairs = pairs.select(key, row, F.col(y).cast("double").alias("y"), F.col(x).cast("double").alias("x")).dropna(subset=["y", "x"])
    r, n = pearson_parts(F.col("y"), F.col("x"))
    whole = pairs.groupBy(key).agg(r.alias("pearson_r"), n.alias("n"), F.avg("y").alias("my"), F.avg("x").alias("mx"))
    chance = F.shiftrightunsigned(F.xxhash64(row, "draw"), 11) / float(1 << 53)
    bounds = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]).tolist()
    times = reduce(lambda a, b: a + b, ((F.col("chance") >= bound).cast("int") for bound in bounds))
    drawn = pairs.join(whole, key).select(key, row, (F.col("y") - F.col("my")).alias("y"), (F.col("x") - F.col("mx")).alias("x"), F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw"))
    drawn = drawn.withColumn("chance", chance).withColumn("w", times).filter("w > 0")
    sums = drawn.groupBy(key, "draw").agg(*(F.sum(F.col("w") * value).alias(name) for name, value in {"s": F.lit(1.0), "sy": F.col("y"), "sx": F.col("x"), "syy": F.col("y") * F.col("y"), "sxx": F.col("x") * F.col("x"), "sxy": F.col("x") * F.col("y")}.items()))
    spread = [F.col("s") * F.col(f"s{a}{a}") - F.col(f"s{a}") * F.col(f"s{a}") for a in "yx"]
    constant = reduce(lambda a, b: a | b, (part <= 1e-12 * F.col("s") * F.col(f"s{a}{a}") for part, a in zip(spread, "yx")))
    one = F.when(~constant, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (F.col("s") * F.col("sxy") - F.col("sx") * F.col("sy")) / F.sqrt(spread[0] * spread[1]))))
    tail = (1 - level) / 2
    ranges = sums.groupBy(key).agg(F.percentile(one, F.array(F.lit(tail), F.lit(1 - tail))).alias("ends"))
    known = F.col("pearson_r").isNotNull()
    return whole.join(ranges, key).select(key, "pearson_r", F.when(known, F.col("ends")[0]).alias("low"), F.when(known, F.col("ends")[1]).alias("high"), "n")
