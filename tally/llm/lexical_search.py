"""Ranked search: the texts that fit each query best, by the words that they share.

Only words of the queries count, so each text shrinks to a short vector of terms and counts. A task arranges its vectors as a
tree: terms are put in order of frequency, rarest first, and vectors that begin with the same terms share a path. Each node
knows the greatest count of every term below it and the least length measure, which together bound the score of all texts below.
A query goes depth first into the most promising branches and leaves out those that cannot reach its best texts so far.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.config import materialize
from tally.llm.decontamination import HashSet
from tally.llm.texts import other_bytes, slices, word_bounds, word_hashes

BLOCK_BYTES = 16 << 20
TREE_DOCS, TREE_TERMS, LEAF_DOCS = 1 << 14, 1 << 22, 64
BETWEEN = other_bytes(string.ascii_letters + string.digits)


def _terms(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, the hashes of their terms, and the bounds of each row's terms."""
    for rows, data, bounds in slices(batch, "text"):
        starts, ends, edges = word_bounds(data, bounds, BETWEEN)
        yield rows, word_hashes(data, starts, ends), edges


def term_vectors(docs: DataFrame, vocabulary: HashSet) -> DataFrame:
    """``key, n, terms, counts`` of every text with a term: all its terms counted, and those of the vocabulary one by one."""
    shared, size = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary.members)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, edges in _terms(batch):
                at, member = shared.value.places(words)
                found, counts = np.unique((np.searchsorted(edges, at, "right") - 1) * size + member, return_counts=True)
                offsets = pa.array(np.searchsorted(found, np.arange(len(rows) + 1) * size), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (found % max(size, 1), counts)]
                lengths = np.diff(edges)
                yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(lengths, pa.int64()), *lists], ["key", "n", "terms", "counts"]).filter(pa.array(lengths > 0))

    return docs.mapInArrow(count, "key long, n long, terms array<int>, counts array<int>")


def weight(total: int, holders: int) -> int:
    """The weight of a term that so many of all texts hold."""
    return math.floor(1000 * math.log((2 * total + 2) / (2 * holders + 1)))


def term_scores(weights: np.ndarray, counts: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """What terms add to the score of a text; grows with the count and falls with the length measure."""
    return weights * (1_000_000_000 * counts // np.maximum(1000 * counts + 20 * measures, 1))


class TermTree:
    """Term vectors as a tree. Node 0 is the root; a leaf is a range of texts in the order of their paths."""

    def __init__(self, keys: np.ndarray, measures: np.ndarray, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray, vocabulary: int):
        self.vocabulary = vocabulary
        order = np.argsort(np.repeat(np.arange(len(keys)), lengths) * vocabulary + terms)  # terms are numbered from the rarest
        self._paths, self._starts, self._lengths = terms[order], np.cumsum(lengths) - lengths, lengths
        self.children, self.ranges, sequence = [[]], [(0, len(keys))], []
        stack = [(0, np.arange(len(keys)), 0)]
        while stack:
            node, texts, depth = stack.pop()
            if node and len(texts) <= LEAF_DOCS or not (self._lengths[texts] > depth).any():
                self.ranges[node] = (len(sequence), len(sequence) + len(texts))
                sequence.extend(texts.tolist())
                continue
            branches = self._branches(texts, depth)
            while len(branches) == 1 and (self._lengths[texts] > depth + 1).any():  # all share this term
                depth += 1
                branches = self._branches(texts, depth)
            for group, deeper in reversed(branches):
                self.children[node].append(len(self.children))
                stack.append((len(self.children), group, depth + deeper))
                self.children.append([])
                self.ranges.append((0, 0))
        for node in range(len(self.children) - 1, -1, -1):
            if self.children[node]:
                self.ranges[node] = (min(self.ranges[c][0] for c in self.children[node]), max(self.ranges[c][1] for c in self.children[node]))
        place = np.empty(len(keys), np.int64)
        place[sequence] = np.arange(len(keys))
        self.keys, self.measures = keys[sequence], measures[sequence]
        cells = np.repeat(place, lengths) * vocabulary + terms
        order = np.argsort(cells)
        self.cells, self.counts = cells[order], counts[order]
        self.least = np.array([self.measures[a:b].min(initial=1 << 62) for a, b in self.ranges])
        self._bound()

    def _branches(self, texts: np.ndarray, depth: int) -> list[tuple[np.ndarray, int]]:
        """Texts parted by their next term; small neighbouring branches are kept together as one."""
        last = len(self._paths) - 1
        following = np.where(self._lengths[texts] > depth, self._paths[np.minimum(self._starts[texts] + depth, last)], self.vocabulary)
        order = np.argsort(following, kind="stable")
        texts, following = texts[order], following[order]
        cuts = [0, *(np.flatnonzero(np.diff(following)) + 1).tolist(), len(texts)]
        out, first = [], 0
        for low, high in zip(cuts[:-1], cuts[1:]):
            if high - first > LEAF_DOCS:
                if low > first:
                    out.append((texts[first:low], 0))
                first = low
            if high - low > LEAF_DOCS:
                out.append((texts[low:high], 1))
                first = high
        return out + ([(texts[first:], 0)] if first < len(texts) else [])

    def _bound(self) -> None:
        """The greatest count of each term below each node but the root, from the leaves upwards."""
        found: list = [None] * len(self.ranges)
        for node in range(len(self.ranges) - 1, 0, -1):
            if self.children[node]:
                terms, counts = (np.concatenate(part) for part in zip(*(found[child] for child in self.children[node])))
            else:
                a, b = np.searchsorted(self.cells, np.array(self.ranges[node]) * self.vocabulary)
                terms, counts = self.cells[a:b] % self.vocabulary, self.counts[a:b]
            order = np.argsort(terms, kind="stable")
            first = np.flatnonzero(np.diff(terms[order], prepend=-1))
            found[node] = terms[order][first], np.maximum.reduceat(counts[order], first) if len(first) else counts
        self.node_cells = np.concatenate([np.empty(0, np.int64), *(node * self.vocabulary + own[0] for node, own in enumerate(found) if own)])
        self.tops = np.concatenate([np.empty(0, np.int64), *(own[1] for own in found if own)])

    def _scores(self, cells: np.ndarray, counts: np.ndarray, owners: np.ndarray, measures: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        wanted = owners[:, None] * self.vocabulary + terms
        at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
        return term_scores(weights, np.where(cells[at] == wanted, counts[at], 0), measures[:, None]).sum(axis=1)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The best scores and keys of these texts and those found before, best first."""
        scores, keys = best
        stack = [(1 << 62, 0)]
        while stack:
            bound, node = stack.pop()
            if len(scores) == limit and bound < scores[-1]:
                continue
            if self.children[node]:
                children = np.array(self.children[node])
                bounds = self._scores(self.node_cells, self.tops, children, self.least[children], terms, weights)
                order = np.argsort(bounds)
                stack += [(top, child) for top, child in zip(bounds[order].tolist(), children[order].tolist()) if top > 0]
                continue
            texts = np.arange(*self.ranges[node])
            own = self._scores(self.cells, self.counts, texts, self.measures[texts], terms, weights)
            good = own > 0 if len(scores) < limit else own >= max(1, scores[-1])
            scores, keys = np.concatenate([scores, own[good]]), np.concatenate([keys, self.keys[texts[good]]])
            order = np.lexsort((keys, -scores))[:limit]
            scores, keys = scores[order], keys[order]
        return scores, keys


def _trees(batches: Iterator[pa.RecordBatch], rank: np.ndarray, total: int, words: int) -> Iterator[TermTree]:
    """Trees over up to TREE_DOCS texts or about TREE_TERMS terms each."""

    def tree(rows: list[pa.RecordBatch]) -> TermTree:
        table = pa.Table.from_batches(rows).combine_chunks()
        key, n, terms, counts = (table.column(i).chunk(0) for i in range(4))
        lengths = np.diff(terms.offsets.to_numpy())
        measures = 50 + 50 * n.to_numpy() * total // words
        return TermTree(key.to_numpy(), measures, lengths, rank[terms.flatten().to_numpy()], counts.flatten().to_numpy().astype(np.int64), len(rank))

    waiting, texts, terms = [], 0, 0
    for batch in batches:
        for first in range(0, len(batch), 512):
            rows = batch.slice(first, 512)
            waiting.append(rows)
            texts, terms = texts + len(rows), terms + len(rows.column(2).flatten())
            if texts >= TREE_DOCS or terms >= TREE_TERMS:
                yield tree(waiting)
                waiting, texts, terms = [], 0, 0
    if waiting:
        yield tree(waiting)


def best_documents(docs: DataFrame, items: DataFrame, limit: int = 50, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``limit`` best documents for each item: the item's key, ``rank, key, score``, from rank 1.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; the case of ASCII letters does not matter. Each
    different term of an item counts once. Equal scores are ranked by the key, a whole number. Only scores above 0 are
    returned, so items and texts without terms, null ones too, are in no row. Rows of items with the same key are one item;
    repeated documents are ranked side by side. Rows without a key are left out. Items are taken in blocks of ``BLOCK_BYTES`` of
    text, so that what is sent to the executors is bounded; every block is held against all documents.
    """
    session, kind = docs.sparkSession, items.schema[item_key].dataType.simpleString()
    named = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("key IS NOT NULL")
    queries = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).filter("item IS NOT NULL AND text IS NOT NULL")
    blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    best = session.createDataFrame([], f"item {kind}, score long, key long")
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow().combine_chunks().to_batches()
        own: dict[object, list[np.ndarray]] = {}
        for part, words, edges in (found for batch in rows for found in _terms(batch)):
            for item, a, b in zip(part.column("item").to_pylist(), edges[:-1], edges[1:]):
                own.setdefault(item, []).append(words[a:b])
        vocabulary = HashSet(np.concatenate([words for found in own.values() for words in found] or [np.empty(0, np.uint64)]))
        if not len(vocabulary.members):
            continue
        vectors = materialize(term_vectors(named, vocabulary), "term-vectors")
        total, words = vectors.agg(F.count("*"), F.sum("n")).first()
        if not total:
            continue
        holders = np.zeros(len(vocabulary.members), np.int64)
        for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
            holders[term] = count
        rank = np.empty(len(holders), np.int64)
        rank[np.argsort(holders, kind="stable")] = np.arange(len(holders))
        weights = np.array([weight(total, count) for count in holders.tolist()])
        wanted = {item: np.searchsorted(vocabulary.members, np.unique(np.concatenate(found))) for item, found in own.items()}
        prepared = [(item, rank[terms], weights[terms]) for item, terms in wanted.items() if len(terms)]
        best = best.union(vectors.filter(F.size("terms") > 0).mapInArrow(_searcher(session.sparkContext.broadcast((prepared, rank)), total, words, limit, items.schema[item_key].dataType), f"item {kind}, score long, key long"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return ranked.select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score")


def _searcher(shared, total: int, words: int, limit: int, item_type):
    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(item_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, rank = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for tree in _trees(batches, rank, total, words):
            best = [tree.search(terms, weights, found, limit) for (_, terms, weights), found in zip(queries, best)]
        for (item, _, _), (scores, keys) in zip(queries, best):
            if len(scores):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(scores), kind), pa.array(scores), pa.array(keys)], ["item", "score", "key"])

    return search
