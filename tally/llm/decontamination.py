"""Benchmark decontamination: find texts that hold test items, also edited or paraphrased ones.

All word n-grams of an item are its seeds, common ones too: an edited copy may have no others. A text with a seed and
enough of the item's words to reach the least score is aligned with the item by the Smith-Waterman method around the
places where seeds meet, and the score says how much of the item it holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.texts import slices, windows, word_bounds, word_hashes

GRAM = 3
MIN_SCORE = 0.5
BLOCK_BYTES = 16 << 20
MATCH, MISMATCH, GAP = 1.0, 0.5, 0.5
MATCHES = "item_id long, score double, first_word long, last_word long"


class HashSet:
    """Membership of many 64-bit hashes at once: a bit table sorts out nearly all before the exact look-up."""

    def __init__(self, members: np.ndarray):
        self.members = np.unique(members)
        self.bits = np.zeros(1 << 22, bool)
        self.bits[self.members >> np.uint64(42)] = True

    def places(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``values`` that hold members, and the places of these in ``members``."""
        if not len(self.members):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        maybe = np.flatnonzero(self.bits[values >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.members, values[maybe]), len(self.members) - 1)
        hit = self.members[at] == values[maybe]
        return maybe[hit], at[hit]


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences and the place in ``words`` of its last word."""
    slope = GAP * np.arange(len(words) + 1)
    row, best, end = np.zeros(len(words) + 1), 0.0, -1
    for word in item:
        new = np.zeros(len(words) + 1)
        np.maximum(row[:-1] + np.where(words == word, MATCH, -MISMATCH), row[1:] - GAP, out=new[1:])
        np.maximum(new, 0, out=new)
        new = np.maximum.accumulate(new + slope) - slope  # gaps within the item's row
        row = new
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top - 1
    return best, end


class Items:
    """Words and n-grams of a block of test items."""

    def __init__(self, ids: list[int], texts: list[str]):
        batch = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.large_string())], ["id", "text"])
        self.ids, self.words = [], []
        grams, owners, places = [], [], []
        for rows, data, bounds in slices(batch, "text"):
            starts, ends, edges = word_bounds(data, bounds)
            words = word_hashes(data, starts, ends)
            found, owner, place = windows(words, edges, GRAM)
            grams.append(found)
            owners.append(owner + len(self.ids))
            places.append(place - edges[owner])
            self.ids += rows.column("id").to_pylist()
            self.words += [words[a:b] for a, b in zip(edges[:-1], edges[1:])]
        empty = [np.empty(0, np.int64)]
        self.grams = np.concatenate(grams or [np.empty(0, np.uint64)])
        self.owners, self.places = np.concatenate(owners or empty), np.concatenate(places or empty)


def _grams(batch: pa.RecordBatch):
    for rows, data, bounds in slices(batch, "text"):
        starts, ends, edges = word_bounds(data, bounds)
        words = word_hashes(data, starts, ends)
        yield rows, words, edges, *windows(words, edges, GRAM)


def _regions(hits: list[tuple[int, int]], length: int, total: int) -> list[tuple[int, int]]:
    """Where the item may lie in the text, by the places (in text, in item) where seeds meet; overlapping ones are merged."""
    slack, out = length // 2 + 4, []
    for place, inside in sorted(hits):
        low, high = max(0, place - inside - slack), min(total, place - inside + length + slack)
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """The test items that each text holds: the text's key, ``item_id, score, first_word, last_word``.

    ``score`` is the alignment score as a share of the item's length, 1 for a verbatim copy; matches below ``min_score``
    are left out. The words are counted from 0 in the text. Null and empty texts and items match nothing; repeated rows
    of either table give repeated matches. Items are taken in blocks of ``BLOCK_BYTES`` of text, so that what is sent
    to the executors is bounded; every block is held against all texts.
    """
    session, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    tests = items.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text")).filter("text IS NOT NULL")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = session.createDataFrame([], f"`{key}` {kind}, {MATCHES}")
    for block in range(blocks):
        rows = tests.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        wanted = Items(rows.column("id").to_pylist(), rows.column("text").to_pylist())
        found = found.union(named.mapInArrow(_aligner(session.sparkContext.broadcast(wanted), min_score), f"key {kind}, {MATCHES}"))
    return found


def _aligner(shared, min_score: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = shared.value
        seeds = HashSet(items.grams)
        by_seed = defaultdict(list)
        for gram, owner, place in zip(np.searchsorted(seeds.members, items.grams).tolist(), items.owners.tolist(), items.places.tolist()):
            by_seed[gram].append((owner, place))
        item_words = [words.tolist() for words in items.words]
        for batch in batches:
            for rows, words, edges, found, owner, place in _grams(batch):
                hits = defaultdict(list)
                at, member = seeds.places(found)
                for row, start, seed in zip(owner[at].tolist(), place[at].tolist(), member.tolist()):
                    for item, inside in by_seed[seed]:
                        hits[row, item].append((start - int(edges[row]), inside))
                out, last, held = [], None, set()
                for (row, item), meets in hits.items():
                    own, wanted = words[edges[row] : edges[row + 1]], items.words[item]
                    if row != last:
                        last, held = row, set(own.tolist())
                    least = min_score * len(wanted)  # a score is at most the number of the item's words that are there
                    if sum(map(held.__contains__, item_words[item])) < least:
                        continue
                    best = (0.0, 0, 0)
                    for low, high in _regions(meets, len(wanted), len(own)):
                        if np.isin(wanted, own[low:high]).sum() < least:
                            continue
                        score, end = align(wanted, own[low:high])
                        if score > best[0]:
                            best = (score, low, low + end)
                    if best[0] >= min_score * len(wanted) * MATCH:
                        back, start = align(wanted[::-1], own[best[1] : best[2] + 1][::-1])
                        out.append((row, items.ids[item], best[0] / len(wanted) / MATCH, best[2] - start, best[2]))
                columns = list(zip(*out)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(pa.array(columns[0], pa.int64())), *(pa.array(c, t) for c, t in zip(columns[1:], (pa.int64(), pa.float64(), pa.int64(), pa.int64())))],
                    ["key", "item_id", "score", "first_word", "last_word"],
                )

    return match
