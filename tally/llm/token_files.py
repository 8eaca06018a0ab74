"""Token ids of a whole corpus as compressed files in key order, and reading them back.

A file set is a Parquet folder whose rows are runs of whole documents: ``part, run`` (place in the order), ``before`` (ids in
the part's earlier runs), ``keys, lengths`` (its documents), ``alphabet, shares`` (the run's different ids and their weights),
``sizes, checksums, data`` (its blocks, see ``id_coder``). Spark commits the files, so a lost or repeated task leaves no half-written part, and
any row can be read without the others.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.id_coder import checksums, decode_blocks, encode_blocks, shares

TOKENIZER_FILE = "word_bpe_49k.json"
RUN_IDS = 1 << 22
ROWS = 1024  # texts encoded at a time
KNOWN_WORDS, KNOWN_CHARS = 1 << 20, 1 << 26
_MARK = "\x01"
# Latin letters that have one lower-case form each, and ASCII punctuation other than an apostrophe.
_LETTERS = "".join(map(chr, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x130), *range(0x131, 0x250)]))
_STOPS = "!\"#$%&()*+,-./:;<=>?@"
_LOWER_LETTERS = "".join(letter for letter in _LETTERS if letter == letter.lower())
_LOWER = re.compile(f"[{_LOWER_LETTERS}]+")


class WordTokenizer(dict):
    """Encodes texts by way of the parts of their different words, each of which goes through the tokenizer once.

    A word of Latin letters, perhaps with punctuation at its end, has two parts: the letters in lower case and the
    punctuation. Any other word is one part. For tokenizers that drop white space and never look across it. The dictionary
    gives each part its place in ``first`` and ``size``, which say where its ids lie in ``ids``. Place 0 is the end of a document.
    """

    def __init__(self, file: bytes, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        self.tokenizer, self.plain = Tokenizer.from_str(file.decode()), None
        mark = self._ids([_MARK])[0]
        self.mark = mark[0] if len(mark) == 1 else None
        self.closing = self._closing_ids()
        normalizer = self.tokenizer.normalizer
        if self.closing is not None and normalizer and normalizer.normalize_str(_LOWER_LETTERS) == _LOWER_LETTERS:
            self.plain = Tokenizer.from_str(file.decode())
            self.plain.normalizer = None
        self.new, self.chars, self.places, self.uses = [], 0, 1, np.full(1, 2)
        self.first, self.size, self.ids = np.zeros(1, np.int64), np.ones(1, np.int64), np.array([end_id], np.uint32)

    def _forget(self) -> None:
        """Drop the parts that came once only, or nearly all parts if these are too few."""
        kept = np.flatnonzero(self.uses > 1)
        kept = kept if len(kept) < KNOWN_WORDS // 2 and self.chars < 2 * KNOWN_CHARS else kept[:1]
        self.ids, ends = _gather(self.ids, self.first, self.size, kept)
        size, places = self.size[kept], np.zeros(self.places, np.int64)
        self.first, self.size, self.uses = ends - size, size, np.full(len(kept), 1)
        places[kept] = np.arange(len(kept))
        words = {word: place for word, place in zip(self, places[1:].tolist()) if place}  # in the order of their places
        self.clear()
        self.update(words)
        self.places, self.chars, self.uses[0] = len(kept), sum(map(len, words)), 2

    def __missing__(self, word: str) -> int:
        self[word] = place = self.places
        self.places += 1
        self.new.append(word)
        return place

    def _ids(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text. Lower-case letters skip a normalizer that leaves them as they are, as it takes a good part of the time."""
        plain = self.plain and all(_LOWER.fullmatch(text.replace(" ", "")) for text in texts)
        return [found.ids for found in (self.plain if plain else self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]

    def _closing_ids(self) -> np.ndarray | None:
        """Which ids end a run of letters, for tokenizers that part letters from punctuation, ignore case and have ids of their own for ends."""
        suffix, (upper, word, stop, both) = getattr(self.tokenizer.model, "end_of_word_suffix", None), self._ids(["WÓRD", "wórd", "),", "Wórd),"])
        if not suffix or upper != word or both != word + stop:
            return None
        vocabulary = self.tokenizer.get_vocab()
        closing = np.zeros(max(vocabulary.values()) + 1, bool)
        closing[[place for token, place in vocabulary.items() if token.endswith(suffix)]] = True
        return closing if closing[word].sum() == 1 else None

    def _encode_words(self, words: list[str], plain: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids that hold those of every word, and where each word's begin and end.

        The ends of plain words, which are letters only, show in the ids. Others are told apart by a mark between them.
        """
        if plain:
            ids = np.array(self._ids([" ".join(words)])[0], np.uint32)
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) == len(words):
                return ids, np.append(0, ends[:-1]), ends
        ids = np.array(self._ids([f" {_MARK} ".join(words)])[0], np.uint32)
        marks = np.flatnonzero(ids == self.mark) if self.mark is not None else []
        if len(marks) == len(words) - 1:
            return ids, np.append(0, marks + 1), np.append(marks, len(ids))
        found = self._ids(words)  # a word holds the mark itself
        ends = np.cumsum(list(map(len, found)))
        return np.fromiter(chain.from_iterable(found), np.uint32), np.append(0, ends[:-1]), ends

    def _learn(self) -> None:
        """Take in the new parts."""
        plain = np.array([self.closing is not None and _LOWER.fullmatch(word) is not None for word in self.new])
        first, size, ids, total = np.zeros(len(self.new), np.int64), np.zeros(len(self.new), np.int64), [self.ids], len(self.ids)
        for kind in (True, False):
            places = np.flatnonzero(plain == kind)
            for i in range(0, len(places), 512):
                own = places[i : i + 512]
                found, starts, ends = self._encode_words([self.new[place] for place in own.tolist()], kind)
                first[own], size[own] = starts + total, ends - starts
                ids.append(found)
                total += len(found)
        self.first, self.size, self.ids = np.append(self.first, first), np.append(self.size, size), np.concatenate(ids)
        self.chars += sum(map(len, self.new))
        self.new = []

    def _parts(self, words: pa.Array) -> np.ndarray:
        """The places of both parts of each word; the second may be empty."""
        whole, stops = words, pa.repeat(pa.scalar("", words.type), len(words))
        if self.closing is not None:
            letters = pc.utf8_rtrim(words, characters=_STOPS)
            plain = pc.and_(pc.equal(pc.utf8_ltrim(letters, characters=_LETTERS), ""), pc.not_equal(letters, ""))
            whole, stops = pc.if_else(plain, pc.utf8_lower(letters), words), pc.if_else(plain, pc.utf8_ltrim(words, characters=_LETTERS), "")
        parts = pa.concat_arrays([whole, stops]).dictionary_encode()
        different = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        places = np.fromiter(map(self.__getitem__, different), np.int64, len(different))
        if self.new:
            self._learn()
        return places.take(parts.indices.to_numpy()).reshape(2, -1).T

    def encode(self, texts: list[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with its end, and the number of ids of each text."""
        if self.places > KNOWN_WORDS or self.chars > KNOWN_CHARS:
            self._forget()
        split = pc.ascii_split_whitespace(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        last, words = split.offsets.to_numpy()[1:], split.values.dictionary_encode()
        at, count = words.indices.to_numpy(), len(words.dictionary)
        parts = self._parts(words.dictionary)
        uses = np.bincount(parts.ravel(), np.repeat(np.bincount(at, minlength=count), 2), self.places).astype(np.int64)
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        # The ids of each different word, then the end of a document.
        ids, ends = _gather(self.ids, self.first, self.size, np.append(parts, 0))
        ends = np.append(ends[1::2], ends[-1])
        size = np.diff(ends, prepend=0)
        ids, ends = _gather(ids, ends - size, size, np.insert(at, last, count))
        return ids, np.diff(ends[last + np.arange(len(last))], prepend=0)


def _gather(ids: np.ndarray, first: np.ndarray, size: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the places in a row, and where those of each place end."""
    size = size.take(at)
    ends = np.cumsum(size)
    return ids.take(np.repeat(first.take(at) - ends + size, size) + np.arange(ends[-1])), ends


@functools.lru_cache(maxsize=2)
def word_tokenizer(file: bytes, end_id: int) -> WordTokenizer:
    """The tokenizer of a file's bytes; its words stay known in the Python process."""
    return WordTokenizer(file, end_id)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> bytes:
    """A tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: bytes, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the ids, in order of the key, to a new folder.

    ``end_id`` follows each document. Null and empty texts have no other id. Repeated rows stay, side by side; rows without a
    key come first. Equal keys are ordered by their texts. The tokenizer must use white space as nothing but a border between words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_file)  # one file, whatever the data
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, part = word_tokenizer(shared.value, end_id), TaskContext.get().partitionId()
        keys, ids, lengths, waiting, run, before = [], [], [], 0, 0, 0
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                rows = batch.slice(first, ROWS)
                found, own = tokenizer.encode(rows.column(1).fill_null(""))
                keys.append(rows.column(0))
                ids.append(found)
                lengths.append(own)
                waiting += len(found)
                if waiting >= RUN_IDS:
                    yield _run(part, run, before, keys, lengths, ids)
                    keys, ids, lengths, waiting, run, before = [], [], [], 0, run + 1, before + waiting
        if keys:
            yield _run(part, run, before, keys, lengths, ids)

    columns = f"part int, run int, before long, keys array<{kind}>, lengths array<long>, alphabet array<int>, shares array<int>, sizes array<int>, checksums array<long>, data binary"
    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(encode, columns).write.parquet(path)


def _run(part: int, run: int, before: int, keys: list[pa.Array], lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(ids)
    counts = np.bincount(ids)
    alphabet = np.flatnonzero(counts)
    dense = np.cumsum(counts > 0) - 1
    parts = shares(counts[alphabet])
    blocks = encode_blocks(dense.take(ids), parts)
    cells = [pa.array([part], pa.int32()), pa.array([run], pa.int32()), pa.array([before], pa.int64()), _cell(pa.concat_arrays(keys))]
    cells += [_cell(pa.array(np.concatenate(lengths), pa.int64())), _cell(pa.array(alphabet.astype(np.int32))), _cell(pa.array(parts.astype(np.int32)))]
    cells += [_cell(pa.array(list(map(len, blocks)), pa.int32())), _cell(pa.array(checksums(ids), pa.int64())), pa.array([b"".join(blocks)], pa.binary())]
    return pa.RecordBatch.from_arrays(cells, ["part", "run", "before", "keys", "lengths", "alphabet", "shares", "sizes", "checksums", "data"])


def _cell(values: pa.Array) -> pa.Array:
    """One row that holds all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The documents of a file set: the key, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included. A block that fails its checksum is an error.
    """
    runs = spark.read.parquet(path)
    kind = runs.schema["keys"].dataType.elementType.simpleString()
    # One row for each task that wrote: its number and the ids in the parts before it.
    totals = runs.groupBy("part").agg(F.max(F.col("before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                lengths, sizes, parts = (row[name].values.to_numpy(zero_copy_only=False) for name in ("lengths", "sizes", "shares"))
                data, edges = row["data"].as_py(), np.concatenate([[0], np.cumsum(sizes)])
                dense = decode_blocks([data[a:b] for a, b in zip(edges[:-1], edges[1:])], int(lengths.sum()), parts.astype(np.int64))
                ids = row["alphabet"].values.to_numpy(zero_copy_only=False)[dense]
                if checksums(ids) != row["checksums"].as_py():
                    raise ValueError(f"A block of part {row['part']}, run {row['run']} is damaged")
                ends = np.cumsum(lengths)
                starts = row["part_start"].as_py() + row["before"].as_py() + ends - lengths
                offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64))
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([row["keys"].values, pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), ids.cast(pa.binary())], ["key", "start", "n_tokens", "ids"])

    placed = runs.join(F.broadcast(starts), "part")
    return placed.mapInArrow(decode, f"key {kind}, start long, n_tokens long, ids binary").withColumnRenamed("key", key)
