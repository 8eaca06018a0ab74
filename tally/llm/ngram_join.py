"""Similarity join on word shingles: which documents share most of their word n-grams, and the groups they form.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. The join is exact:

1. Shingles are dealt to buckets by hash, which find out how many documents hold each. A shingle that only
   one document holds cannot be part of an overlap. A document too few of whose shingles are shared drops out.
2. Each remaining document names its rarest shared shingles as seeds, as many as it takes for two linked
   documents to have one in common. All documents with a seed gather at the smallest of them, the hub.
3. The documents of a hub are indexed in blocks by inverted lists, and a T-occurrence search finds those that
   hold enough of a query's shingles, by counting in how many of its lists each stands. Queries are the hub and each
   document that does not link with it: all that do are in one group already, so links among them add nothing.

Shingles move as packed 48-bit hashes. Those that more than one in ``COMMON`` documents hold skip the
buckets, so that no bucket gathers a list as long as the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.config import materialize
from tally.llm.components import connected_components
from tally.llm.texts import mix, slices, windows, word_bounds, word_hashes

COMMON = 50
BLOCK = 512
COUNT, FOUND, SIZES = 0, 1, 2  # kinds of packets: shingles to count, counted shingles, set sizes
PACKET = "bucket int, kind int, keys binary, counts binary, shingles binary, spread binary"
MANY = 65534  # documents that hold a shingle are counted up to here


def distinct_shingles(batch: pa.RecordBatch, text: str, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with their distinct shingles, in order of the shingle and then of the row."""
    for rows, data, bounds in slices(batch, text):
        starts, ends, words = word_bounds(data, bounds)
        shingles, owner, _ = windows(word_hashes(data, starts, ends), words, size)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        new = np.ones(len(order), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        yield rows, shingles[new], owner[new]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)
    return starts, np.diff(np.append(starts, len(values)))


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles that stand out as held by more than about one in ``COMMON`` documents, sorted.

    There are at most ``2 * COMMON`` times as many as an average document has, however many documents there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shingles, _ in distinct_shingles(batch, "text", size):
                starts, lengths = _runs(shingles)
                often = lengths >= max(8, len(rows) / COMMON)
                yield pa.RecordBatch.from_arrays([pa.array(shingles[starts[often]].view(np.int64)), pa.array(lengths[often])], ["shingle", "n"])

    total = docs.count()
    often = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).filter(F.col("n") >= total / COMMON / 2)
    return np.sort(often.toArrow().column("shingle").to_numpy().view(np.uint64))


def _pack(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash."""
    return shingles.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    shingles = np.zeros((len(packed) // 6, 8), np.uint8)
    shingles[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return shingles.view(np.uint64).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Keys as steps from one to the next, which compress well where a table is in order of its key."""
    return np.diff(keys, prepend=0).tobytes()


def _packets(kind: int, bucket: np.ndarray, owner: np.ndarray, keys: np.ndarray, shingles: np.ndarray, spread: np.ndarray | None = None) -> pa.RecordBatch:
    """One packet for each bucket, with its shingles by document. ``owner`` holds places in ``keys``."""
    order = np.argsort(owner.astype(np.uint16) if len(keys) <= 65536 else owner, kind="stable")
    order = order[np.argsort(bucket[order].astype(np.uint16) if len(bucket) and bucket.max() < 65536 else bucket[order], kind="stable")]
    bucket, owner = bucket[order], owner[order]
    starts, lengths = _runs(bucket.astype(np.int64) * max(1, len(keys)) + owner)
    groups, sizes = _runs(bucket[starts])
    pieces = {"keys": [], "counts": [], "shingles": [], "spread": []}
    names, counts = keys[owner[starts]], lengths.astype(np.uint32)
    shingles, spread = shingles[order], None if spread is None else spread[order]
    edges = np.append(starts, len(order))
    for first, n in zip(groups.tolist(), sizes.tolist()):
        low, high = edges[first], edges[first + n]
        pieces["keys"].append(_pack_keys(names[first : first + n]))
        pieces["counts"].append(counts[first : first + n].tobytes())
        pieces["shingles"].append(_pack(shingles[low:high]))
        pieces["spread"].append(b"" if spread is None else spread[low:high].tobytes())
    return _batch(kind, bucket[starts[groups]], pieces)


def _batch(kind: int, buckets: np.ndarray, pieces: dict[str, list[bytes]]) -> pa.RecordBatch:
    columns = [pa.array(buckets.astype(np.int32)), pa.array(np.full(len(buckets), kind, np.int32)), *(pa.array(x, pa.binary()) for x in pieces.values())]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "kind", *pieces])


def _home(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket that gathers what is known of a document."""
    return (mix(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _read(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, counts, shingles and spread of all packets of a kind."""
    rows = table.filter(pc.equal(table.column("kind"), kind))
    keys = [np.cumsum(np.frombuffer(x, np.int64)) for x in rows.column("keys").to_pylist()]
    counts, shingles, spread = (b"".join(rows.column(name).to_pylist()) for name in ("counts", "shingles", "spread"))
    return np.concatenate([np.empty(0, np.int64), *keys]), np.frombuffer(counts, np.uint32), _unpack(shingles), np.frombuffer(spread, np.uint16)


def shared_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row for each key: ``key, n`` (its set's size) and, where a partner is possible, ``shingles, seeds, whole``.

    ``shingles`` are the packed hashes that other documents also hold, ``whole`` says that these are all it has. A seed has
    in its lower 16 bits how many documents hold it.
    """
    buckets = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            for rows, shingles, owner in distinct_shingles(batch, "text", size):
                keys = rows.column("key").to_numpy()
                home = _home(keys, buckets)
                order = np.argsort(home, kind="stable")
                groups, lengths = _runs(home[order])
                counts = np.bincount(owner, minlength=len(keys)).astype(np.uint32)
                cuts = [order[a : a + n] for a, n in zip(groups, lengths)]
                yield _batch(SIZES, home[order][groups], {
                    "keys": [_pack_keys(keys[c]) for c in cuts], "counts": [counts[c].tobytes() for c in cuts], "shingles": [b""] * len(cuts), "spread": [b""] * len(cuts),
                })
                edges = np.zeros(len(shingles) + 1, np.int64)  # the shingles are in order, so each common one is a run of them
                np.add.at(edges, np.searchsorted(shingles, common, "left"), 1)
                np.add.at(edges, np.searchsorted(shingles, common, "right"), -1)
                often = np.cumsum(edges[:-1]) > 0
                rare = ~often
                yield _packets(COUNT, ((shingles[rare] >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64), owner[rare], keys, shingles[rare])
                if often.any():
                    yield _packets(FOUND, home[owner[often]], owner[often], keys, shingles[often], np.full(often.sum(), MANY, np.uint16))

    def count(table: pa.Table) -> pa.Table:
        keys, counts, shingles, _ = _read(table, COUNT)
        owner = np.repeat(np.arange(len(keys)), counts)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        _, lengths = _runs(shingles)
        spread = np.repeat(lengths, lengths)
        names, place = np.unique(keys, return_inverse=True)
        keep = spread > 1
        owner = place[owner[keep]]
        found = _packets(FOUND, _home(names, buckets)[owner], owner, names, shingles[keep], np.minimum(spread[keep], MANY).astype(np.uint16))
        passed = table.filter(pc.not_equal(table.column("kind"), COUNT))
        return pa.concat_tables([pa.Table.from_batches([found]), passed.select(found.schema.names).cast(found.schema)])

    def gather(table: pa.Table) -> pa.Table:
        names, sizes, _, _ = _read(table, SIZES)
        names, first = np.unique(names, return_index=True)
        sizes = sizes[first].astype(np.int64)
        keys, counts, shingles, spread = _read(table, FOUND)
        owner = np.searchsorted(names, np.repeat(keys, counts))
        order = np.lexsort((shingles, owner))
        new = np.ones(len(order), bool)  # a repeated row brings its shingles twice
        new[1:] = (shingles[order][1:] != shingles[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        order = order[new]
        owner, shingles, spread = owner[order], shingles[order], spread[order]
        have = np.bincount(owner, minlength=len(names))
        need = -(-sizes * percent // 100)
        edges = np.concatenate([[0], np.cumsum(have)])
        packed, seeds = [None] * len(names), [None] * len(names)
        for i in np.flatnonzero((have >= need) & (sizes > 0)).tolist():
            own, rarity = shingles[edges[i] : edges[i + 1]], spread[edges[i] : edges[i + 1]]
            rarest = np.lexsort((own, rarity))[: have[i] - need[i] + 1]
            packed[i] = _pack(own)
            seeds[i] = (own[rarest] | rarity[rarest]).view(np.int64)  # the hashes leave room for the count
        return pa.table({
            "key": names, "n": sizes, "shingles": pa.array(packed, pa.binary()), "seeds": pa.array(seeds, pa.list_(pa.int64())), "whole": have == sizes,
        })

    dealt = docs.select("key", "text").mapInArrow(deal, PACKET)
    counted = dealt.groupBy("bucket").applyInArrow(count, PACKET)
    return counted.groupBy("bucket").applyInArrow(gather, "key long, n long, shingles binary, seeds array<long>, whole boolean")


class InvertedLists:
    """Inverted lists of a block of documents, for T-occurrence search.

    The list of a shingle that more than half of the documents hold has those without it, so that near copies of one text,
    which hold almost the same shingles, have short lists too.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sizes, self.held, shingles = sizes, np.array([len(s) for s in sets]), np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        documents = np.repeat(np.arange(len(sets)), self.held)[order]
        starts, lengths = _runs(shingles[order])
        self.shingles, self.inverse = shingles[order][starts], 2 * lengths > len(sets)
        lists = np.repeat(np.arange(len(starts)), lengths)
        often = self.inverse[lists]
        without = np.ones((self.inverse.sum(), len(sets)), bool)  # fewer than two places for each shingle of a document
        without[(np.cumsum(self.inverse) - 1)[lists[often]], documents[often]] = False
        row, missing = np.nonzero(without)
        lists = np.concatenate([lists[~often], np.flatnonzero(self.inverse)[row]])
        self.documents = np.concatenate([documents[~often], missing])[np.argsort(lists, kind="stable")]
        self.edges = np.concatenate([[0], np.cumsum(np.bincount(lists, minlength=len(starts)))])

    def _occurrences(self, lists: np.ndarray) -> np.ndarray:
        """In how many of the lists each document stands."""
        lengths = self.edges[lists + 1] - self.edges[lists]
        first = np.cumsum(lengths) - lengths
        places = np.repeat(self.edges[lists] - first, lengths) + np.arange(lengths.sum())
        return np.bincount(self.documents[places], minlength=len(self.sizes))

    def search(self, query: np.ndarray, size: int, percent: int) -> list[int]:
        """Documents whose similarity with the query is at least ``percent``."""
        most = np.minimum(self.held, len(query))
        if not (100 * most >= percent * (size + self.sizes - most)).any():
            return []
        lists = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        lists = lists[self.shingles[lists] == query]
        if 100 * len(lists) < percent * size:
            return []
        inverse = self.inverse[lists]
        overlap = inverse.sum() + self._occurrences(lists[~inverse]) - self._occurrences(lists[inverse])
        return np.flatnonzero(100 * overlap >= percent * (size + self.sizes - overlap)).tolist()


def _search_block(percent: int):
    """Links found in one block of a hub's documents, but for those between documents that others connect already.

    A row with no ``other`` is a document of a hub with more blocks that does not link with it.
    """

    def search(table: pa.Table) -> pa.Table:
        keys, sizes = table.column("key").to_pylist(), table.column("n").to_numpy()
        asks, blocks = table.column("asks").to_numpy(zero_copy_only=False).astype(bool), table.column("blocks")[0].as_py()
        sets = [_unpack(x) for x in table.column("shingles").to_pylist()]
        queries, members = np.flatnonzero(asks).tolist(), np.flatnonzero(~asks)
        lists = InvertedLists([sets[i] for i in members], sizes[members]) if len(members) else None
        links, above = [], {key: key for key in keys}

        def root(key: int) -> int:
            while above[key] != key:
                above[key] = above[above[key]]
                key = above[key]
            return key

        def connect(query: int) -> list[int]:
            hits = members[lists.search(sets[query], int(sizes[query]), percent)].tolist()
            for hit in hits:
                if root(keys[hit]) != root(keys[query]):
                    above[root(keys[hit])] = root(keys[query])
                    links.append((keys[query], keys[hit]))
            return hits

        linked = set().union(*map(connect, queries if lists else []))
        for other in set(members.tolist()) - linked:
            if blocks == 1:
                connect(other)
            else:
                links.append((keys[other], None))
        hub = table.column("hub")[0].as_py()
        return pa.table({"hub": pa.array([hub] * len(links), pa.int64()), "key": pa.array([a for a, _ in links], pa.int64()), "other": pa.array([b for _, b in links], pa.int64())})

    return search


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Group the documents that link through shingle sets with a Jaccard similarity of ``percent`` or more.

    Returns one row for each key, which must be an integer: the key, ``n_shingles`` (size of its set) and
    ``component_id`` (the smallest key that it reaches by links, itself included). Upper and lower case ASCII
    letters are alike; a text with fewer than ``size`` words has all its words as its only shingle. A text that is null
    or has no word has an empty set and links with nothing. Rows without a key are left out, rows repeated with
    their key count once.
    """
    named = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sets = materialize(shared_shingles(named, size, percent), "shingle-sets")

    # Documents with equal sets are one class, and the smallest of them stands for all.
    kept = sets.filter("shingles IS NOT NULL")
    content = kept.select("key", F.when(F.col("whole"), F.sha1("shingles")).otherwise(F.col("key").cast("string")).alias("content"))
    alike = content.groupBy("content").agg(F.min("key").alias("leader"), F.count("*").alias("copies"))
    classes = materialize(content.join(alike, "content").select("key", "leader", "copies"), "shingle-classes")

    # A seed that only the copies of a document hold leads nowhere.
    seeds = kept.select("key", "seeds").join(classes.filter("key = leader"), "key").select("key", "copies", F.explode("seeds").alias("seed"))
    held_by = F.col("seed").bitwiseAND(0xFFFF)
    seeds = seeds.filter((held_by >= MANY) | (held_by > F.col("copies"))).select("key", F.shiftright("seed", 16).alias("seed"))
    hubs = seeds.groupBy("seed").agg(F.min("key").alias("hub"), F.max("key").alias("last")).filter("hub < last").select("seed", "hub")
    near = materialize(seeds.join(hubs, "seed").filter("key <> hub").select("hub", "key").distinct(), "shingle-hubs")
    blocks = near.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    gathered = near.union(blocks.select("hub", F.col("hub").alias("key"))).join(blocks, "hub")
    gathered = materialize(gathered.join(kept.select("key", "n", "shingles"), "key").select("hub", "key", "blocks", "n", "shingles"), "shingle-gathered")

    def search(members: DataFrame, queries: DataFrame) -> DataFrame:
        """Hold every query of a hub against all blocks of its members."""
        members = members.filter("key <> hub").withColumns({"block": F.pmod(F.xxhash64("key"), "blocks").cast("int"), "asks": F.lit(False)})
        queries = queries.withColumns({"block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "asks": F.lit(True)})
        found = members.unionByName(queries).groupBy("hub", "block").applyInArrow(_search_block(percent), "hub long, key long, other long")
        return materialize(found, "shingle-links")

    links = search(gathered, gathered.filter("key = hub"))
    rest = links.filter("other IS NULL").select("hub", "key")
    links = links.filter("other IS NOT NULL")
    if not rest.isEmpty():
        large = gathered.filter("blocks > 1")
        # An overlap holds shared shingles only. Where these are too few even for the smallest document of the hub, there is no link.
        smallest = large.filter("key <> hub").groupBy("hub").agg(F.min("n").alias("smallest"))
        fits = (100 + percent) * F.octet_length("shingles") / 6 >= percent * (F.col("n") + F.col("smallest"))
        queries = materialize(large.join(rest, ["hub", "key"], "left_semi").join(smallest, "hub").filter(fits).drop("smallest"), "shingle-queries")
        again = search(large.join(queries.select("hub").distinct(), "hub", "left_semi"), queries)
        links = links.union(again.filter("other IS NOT NULL"))

    groups = connected_components(links.select("key", "other")).withColumnRenamed("node", "leader")
    placed = classes.join(groups, "leader", "left").select("key", F.coalesce("component", "leader").alias("component_id"))
    return sets.join(placed, "key", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
