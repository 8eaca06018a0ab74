"""Text quality scores: ridge regression on random Fourier features of text statistics, calibrated isotonically."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tally.llm.texts import slices, word_bounds, word_hashes

STATISTICS = (
    "log_words", "word_length", "capitals", "symbols", "punctuation", "digits", "repeated_words", "distinct_words",
    "repeated_lines", "symbol_words",
)
FEATURES = 192
BINS = 1000


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_CAPITAL, _LETTER = _table(bytes(range(65, 91))), _table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
_SYMBOL, _MARK, _DIGIT = _table(b"#*$%&|<>"), _table(b".,;:!?\"'()-"), _table(b"0123456789")


def _distinct(values: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """Number of different values in each row."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=rows)


def _measure(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with the statistics of their texts."""
    for rows, data, bounds in slices(batch, text):
        n = len(rows)
        starts, ends, words = word_bounds(data, bounds)
        hashes = word_hashes(data, starts, ends)
        owner, counts = np.repeat(np.arange(n), np.diff(words)), np.diff(words)

        def share(table, of=data):
            return np.diff(np.concatenate([[0], np.cumsum(table[of])])[bounds])

        size, many = np.maximum(1, np.diff(bounds)), np.maximum(1, counts)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        ends_odd = _SYMBOL[data[ends - 1]] | (data[ends - 1] == 33)
        breaks = np.zeros(len(data) + 1, bool)
        breaks[bounds[:-1]] = True
        breaks[1:] |= data == 10
        # A line is known by the sum of the hashes of its words and their number.
        line = np.cumsum(breaks)[starts]
        first = np.flatnonzero(np.diff(line, prepend=-1))
        lines = np.add.reduceat(hashes, first) if len(first) else np.empty(0, np.uint64)
        with_words = np.bincount(owner[first], minlength=n)
        stats = np.column_stack([
            np.log1p(counts), np.bincount(owner, ends - starts, n) / many, share(_CAPITAL) / np.maximum(1, share(_LETTER)), share(_SYMBOL) / size,
            share(_MARK) / size, share(_DIGIT) / size, np.bincount(owner[same], minlength=n) / many, _distinct(hashes, owner, n) / many,
            1 - _distinct(lines, owner[first], n) / np.maximum(1, with_words), np.bincount(owner[ends_odd], minlength=n) / many,
        ])
        yield rows, stats


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``stats``, the numbers named in ``STATISTICS`` for every whole text; a null text counts as empty.

    All other columns stay.
    """
    docs = docs.drop("stats")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, stats in _measure(batch, text):
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * stats.shape[1]), pa.array(stats.ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "stats"])

    return docs.mapInArrow(measure, StructType(docs.schema.fields + [StructField("stats", ArrayType(DoubleType()))]))


@dataclass
class QualityModel:
    """Centre and spread of the statistics, random projection, weights and the steps of the calibration."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate the Gaussian kernel of two rows of statistics."""
        scaled = np.clip((stats - self.centre) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -0.5, 1.5)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.levels)


def _stats_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("stats").flatten()).reshape(len(batch), len(STATISTICS))


def fit(labelled: DataFrame, label: str = "quality", features: int = FEATURES, width: float = 3.0, ridge: float = 1e-2, seed: int = 5) -> QualityModel:
    """Learn from rows with ``stats`` and a 0/1 label; rows without a label are left out.

    Every partition adds up its part of the normal equations, so that only sums of a fixed size leave the
    executors. The calibration pools adjacent violators over the mean labels of ``BINS`` score ranges. With no
    labelled row every text scores 1.
    """
    known = labelled.select("stats", F.col(label).cast("double").alias("label")).filter("label IS NOT NULL")
    n = len(STATISTICS)
    sums = known.agg(*(f(F.col("stats")[i]) for i in range(n) for f in (F.avg, F.stddev_pop))).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array([sums[2 * i] or 0.0 for i in range(n)]), np.array([max(sums[2 * i + 1] or 0.0, 1e-3) for i in range(n)]),
        rng.normal(0, 1 / width, (n, features)), rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.array([0.0]), np.array([1.0]),
    )

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            x = model.features(_stats_of(batch))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        if total.any():
            at = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "value"])

    parts = known.mapInArrow(equations, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    if not len(parts):
        return model
    total = np.zeros((features + 1) * (features + 2))
    total[parts.column("at").to_numpy()] = parts.column("value").to_numpy()
    total = total.reshape(features + 1, features + 2)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(features + 1), total[:, -1])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.floor((model.raw(_stats_of(batch)) + 0.5) / 2 * BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(place), batch.column("label")], ["place", "label"])

    bins = known.mapInArrow(ranges, "place long, label double").groupBy("place").agg(F.avg("label").alias("level"), F.count("*").alias("n")).orderBy("place").collect()
    model.steps, model.levels = isotonic([((b.place + 0.5) / BINS * 2 - 0.5, b.level, b.n) for b in bins])
    return model


def isotonic(points: list[tuple[float, float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing levels nearest to (place, level, weight) points in order of place: pooled adjacent violators."""
    pools: list[list] = []
    for place, level, weight in points:
        pools.append([level * weight, weight, [place]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, weight, places = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + weight, pools[-1][2] + places]
    return np.array([p for pool in pools for p in pool[2]]), np.array([pool[0] / pool[1] for pool in pools for _ in pool[2]])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``stats`` by ``score``, 0 to 1; higher is likelier good text. All other columns stay."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = pa.array(shared.value.score(_stats_of(batch)))
                rest = batch.drop_columns(["stats"])
                yield pa.RecordBatch.from_arrays([*rest.columns, scores], [*rest.schema.names, "score"])

    rest = [field for field in docs.schema.fields if field.name != "stats"]
    return docs.mapInArrow(apply, StructType([*rest, StructField("score", DoubleType())]))


def keep_good(docs: DataFrame, model: QualityModel, least: float, text: str = "text") -> DataFrame:
    """The rows whose text scores ``least`` or more, with the same columns. Texts are measured and judged in one pass."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, stats in _measure(batch, text):
                yield rows.filter(pa.array(shared.value.score(stats) >= least))

    return docs.mapInArrow(judge, docs.schema)
