"""How the vocabulary of each source differs from that of the other sources and of the whole language.

Tasks fold whole documents into stripes: for each language and term, the documents and occurrences in every source. Stripes
are summed by language and term, and each summed stripe then adds its part to the divergence of all pairs of sources. All numbers are whole,
so the result does not depend on the order of the work.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.config import materialize
from tally.llm.texts import other_bytes, slices, word_bounds, word_hashes

STRIPES = 1 << 20  # stripe entries that a task gathers before it passes them on
BETWEEN = other_bytes(string.ascii_letters)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of the bytes as strings, ASCII letters in lower case."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    taken = _LOWER[data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken))


def _sums(keys: tuple[np.ndarray, ...], *values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each different key first stands, and the sums of the values over its places. The last key counts most."""
    order = np.lexsort(keys)
    changes = np.zeros(len(order), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= np.diff(key[order]) != 0
    first = np.flatnonzero(changes)
    return order[first], [np.add.reduceat(value[order], first) if len(first) else value[:0] for value in values]


class Stripes:
    """Term counts of many documents: one entry for each different (term, group), where a group is a language and source."""

    def __init__(self):
        self.groups: dict[tuple[str, str], int] = {}
        self.clear()

    def clear(self) -> None:
        self.waiting, self.size = [], 0

    def add(self, rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> None:
        names = zip(rows.column("lang").to_pylist(), rows.column("source").to_pylist())
        groups = np.array([self.groups.setdefault(name, len(self.groups)) for name in names])
        starts, ends, edges = word_bounds(data, bounds, BETWEEN)
        hashes = word_hashes(data, starts, ends)
        owners = np.repeat(np.arange(len(rows)), np.diff(edges))
        first, (counts,) = _sums((owners, hashes), np.ones(len(hashes), np.int64))  # one entry for each text and term
        own, (texts, counts) = _sums((groups[owners[first]], hashes[first]), np.ones(len(first), np.int64), counts)
        first = first[own]
        self.waiting.append((hashes[first], groups[owners[first]], texts, counts, _strings(data, starts[first], ends[first])))
        self.size += len(first)

    def fold(self) -> pa.RecordBatch:
        """All entries gathered so far, each once: ``lang, term, source, texts, n``."""
        hashes, groups, texts, counts = (np.concatenate(part) for part in list(zip(*self.waiting))[:4])
        first, (texts, counts) = _sums((groups, hashes), texts, counts)
        terms = pa.concat_arrays([part[4] for part in self.waiting]).take(pa.array(first))
        langs, sources = (pa.array([name[i] for name in self.groups], pa.string()).take(pa.array(groups[first])) for i in range(2))
        self.clear()
        return pa.RecordBatch.from_arrays([langs, terms.cast(pa.string()), sources, pa.array(texts), pa.array(counts)], ["lang", "term", "source", "texts", "n"])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stripes = Stripes()
    for batch in batches:
        for rows, data, bounds in slices(batch, "text"):
            stripes.add(rows, data, bounds)
            if stripes.size >= STRIPES:
                yield stripes.fold()
    if stripes.size:
        yield stripes.fold()


def term_stripes(docs: DataFrame, min_texts: int = 3) -> DataFrame:
    """``lang, term, counts``: occurrences by source of every term that at least ``min_texts`` texts of the language hold."""
    entries = docs.select("lang", "source", "text").mapInArrow(_fold, "lang string, term string, source string, texts long, n long")
    summed = entries.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("texts").alias("texts"), F.sum("n").alias("n"))
    stripes = summed.groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return stripes.filter(F.col("texts") >= min_texts).drop("texts")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """One more than the smoothed share of a term in billionths, rounded down."""
    return F.lit(1) + F.call_function("div", F.lit(10**9).cast("decimal(10)") * (count + 1).cast("decimal(20)"), (total + terms).cast("decimal(20)"))


def shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The same for arrays. The division goes by three digits at a time, so that no number grows too large."""
    out, rest = np.zeros(counts.shape, np.int64), counts + 1
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // whole
        rest %= whole
    return out + 1


def _pair_sums(known):
    """Partial sums of the divergence for every ordered pair of a language's sources."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, sums = known.value, {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            counts = batch.column("counts")
            offsets = counts.offsets.to_numpy()
            entries = counts.flatten()
            names, n = entries.field("source").to_pylist(), entries.field("n").to_numpy()
            for lang in set(langs.tolist()):
                places, whole = groups[lang]
                total = sums.setdefault(lang, np.zeros((len(places), len(places)), np.int64))
                rows = np.flatnonzero(langs == lang)
                step = max(1, (1 << 20) // len(places))
                for some in (rows[i : i + step] for i in range(0, len(rows), step)):
                    table = np.zeros((len(some), len(places)), np.int64)
                    for i, row in enumerate(some.tolist()):
                        a, b = offsets[row] - offsets[0], offsets[row + 1] - offsets[0]
                        table[i, [places[name] for name in names[a:b]]] = n[a:b]
                    kinds, often = np.unique(table, axis=0, return_counts=True)  # most rare terms look alike
                    table = shares(kinds, whole)
                    for i in range(len(places)):
                        apart = table[:, i, None] - table
                        total[i] += (apart * apart // table * often[:, None]).sum(axis=0)
        for lang, total in sums.items():
            names = pa.array(list(groups[lang][0]), pa.string())
            own, other = np.divmod(np.arange(total.size), len(names))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * total.size, pa.string()), names.take(pa.array(own)), names.take(pa.array(other)), pa.array(total.ravel())], ["lang", "source", "item", "value"])

    return add


def source_divergence(docs: DataFrame, min_texts: int = 3, top_terms: int = 200, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets the words of each source apart.

    Terms are runs of ASCII letters and of characters beyond ASCII; the case of ASCII letters does not matter. Only terms of at
    least ``min_texts`` texts of the language count. With p and q as smoothed shares of a term in billionths, a term adds (p - q)^2 / q,
    rounded down. Rows of part ``pair`` give the sum over all terms for each other source of the language; rows of part ``term`` give
    the ``top_terms`` terms that the source uses more than its language does. Ranks start at 1; equal values are ranked by item.

    Nulls count as empty strings. Repeated rows count each time. A source without terms is compared like any other, and without any
    terms in a language its values are 0. Each task holds a number for every pair of sources in one language, as the result does.
    """
    named = docs.select(*(F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for name, column in (("text", text), ("lang", lang), ("source", source))))
    stripes = materialize(term_stripes(named, min_texts), "term-stripes")
    entries = stripes.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x["n"]).alias("all"), F.inline("counts"))
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = stripes.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left").fillna(0)
    groups = materialize(groups.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang"))), "sources")

    known: dict[str, tuple[dict[str, int], list[int]]] = {}
    for row in groups.collect():  # one row for each source; the result holds one for each pair of them
        places, whole = known.setdefault(row.lang, ({}, []))
        places[row.source] = len(places)
        whole.append(row.total + row.terms)
    shared = docs.sparkSession.sparkContext.broadcast({name: (places, np.array(whole)) for name, (places, whole) in known.items()})
    sums = stripes.select("lang", "counts").mapInArrow(_pair_sums(shared), "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("all"), F.col("lang_total"), F.col("terms"))
    own = entries.filter("n > 0").join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    own = own.filter("p > q").select("lang", "source", "part", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(own.withColumn("rank", rank).filter(F.col("rank") <= top_terms))
