"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.texts import slices

UNDETERMINED = "und"
BUCKETS = 1 << 14
SIZES = (1, 2, 3)


def ngram_buckets(batch: pa.RecordBatch, column: str, buckets: int = BUCKETS) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Hashed n-grams of lower-cased characters for runs of rows: the rows, buckets and row of each n-gram.

    Every text is read between two spaces, and characters that are not letters count as spaces, so that
    symbols, digits and layout say nothing about a language.
    """
    for rows, data, bounds in slices(batch, column, 1 << 20):
        texts = pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(rows.column(column), "")), " ")
        lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
        points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
        letters = ((points >= 97) & (points <= 122)) | (points >= 0xAA)
        points = np.where(letters, points, np.uint32(32))
        owner = np.repeat(np.arange(len(rows)), lengths)
        found, rows_of = [], []
        for size in SIZES:
            code = np.zeros(max(0, len(points) - size + 1), np.uint64)
            for k in range(size):
                code = (code + points[k : k + len(code)]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size)
            keep = (owner[: len(code)] == owner[size - 1 :][: len(code)]) & (points[: len(code)] != 32)
            found.append(((code >> np.uint64(40)) % np.uint64(buckets))[keep].astype(np.int64))
            rows_of.append(owner[: len(code)][keep])
        yield rows, np.concatenate(found), np.concatenate(rows_of)


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", buckets: int = BUCKETS, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Count the n-grams of every labelled text; return the languages and their log-probability matrix.

    Rows without a label are left out. What reaches the driver has one number for each language and bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, grams, owner in ngram_buckets(batch, "text", buckets):
                names, codes = np.unique(rows.column("label").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                counts = np.bincount(codes[owner] * buckets + grams, minlength=len(names) * buckets).reshape(len(names), buckets)
                for name, row in zip(names.tolist(), counts):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(row[used])], ["label", "bucket", "n"])

    known = labelled.select(F.col(text).alias("text"), F.col(label).cast("string").alias("label")).filter("label IS NOT NULL")
    counts = known.mapInArrow(count, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts.column("label").to_pylist()))
    table = np.full((len(names), buckets), smoothing)
    if names:
        table[np.searchsorted(names, counts.column("label").to_numpy()), counts.column("bucket").to_numpy()] += counts.column("n").to_numpy()
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The likeliest language of every text: the key, ``lang_pred`` and ``score``, its posterior probability.

    A text that is null or has no letter is ``und`` with score 0, as is every text if no language was learned.
    Ties go to the language that sorts first. All languages are equally likely beforehand.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x buckets numbers, whatever the data

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        by_bucket = np.ascontiguousarray(table.T)
        for batch in batches:
            for rows, grams, owner in ngram_buckets(batch, "text", table.shape[1]):
                if names:
                    sums = np.stack([np.bincount(owner, by_bucket[grams, k], len(rows)) for k in range(len(names))], axis=1)
                    odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                    best, share = sums.argmax(axis=1), 1 / odds.sum(axis=1)
                letter = rows.column("letter").to_numpy(zero_copy_only=False).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("key"),
                        pa.array([names[best[i]] if names and letter[i] else UNDETERMINED for i in range(len(rows))], pa.string()),
                        pa.array([float(share[i]) if names and letter[i] else 0.0 for i in range(len(rows))], pa.float64()),
                    ],
                    ["key", "lang_pred", "score"],
                )

    kind = docs.schema[key].dataType.simpleString()
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), has_letter.alias("letter"))
    return rows.mapInArrow(score, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
