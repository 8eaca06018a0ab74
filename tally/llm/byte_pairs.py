"""Byte-pair encoding and decoding of whole texts by tree reduction.

Encoded pieces of text form a monoid: two neighbours join into the encoding of their combined text. A text is
halved until its parts are short, the parts are encoded, and neighbours join up the tree. Only a window
around each seam is encoded again, and it grows until the tokens outside it cannot change.

A white space after a character that is not white space always starts a new match of the split pattern, and
no match before it looks further. Tokens on either side of such a place are final, so a window may end there.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 8192
FIRST_WINDOW = 32
BATCH_BYTES = 8 << 20


class TreeCodec:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.leaf_chars = max(2, leaf_chars)

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, low: int, high: int) -> list[int]:
        if high - low <= self.leaf_chars:
            return self.encoding.encode_ordinary(text[low:high])
        seam = (low + high) // 2
        return self._join(text, low, seam, high, self._encode(text, low, seam), self._encode(text, seam, high))

    def _join(self, text: str, low: int, seam: int, high: int, left: list[int], right: list[int]) -> list[int]:
        """The encoding of ``text[low:high]`` from those of its two parts."""
        size, first, last = FIRST_WINDOW, None, None
        while first is None or last is None:
            first = _last_break(text, max(low, seam - size), seam, low) if first is None else first
            last = _first_break(text, seam, min(high, seam + size), high) if last is None else last
            size *= 4
        return (
            left[: len(left) - self._tokens_in(reversed(left), text[first:seam])]
            + self.encoding.encode_ordinary(text[first:last])
            + right[self._tokens_in(right, text[seam:last]) :]
        )

    def _tokens_in(self, tokens, text: str) -> int:
        """How many of the tokens, in this order, cover the text."""
        rest, count = len(text.encode()), 0
        for token in tokens if rest else ():
            rest -= len(self.token_bytes[token])
            count += 1
            if rest <= 0:
                break
        return count

    def decode(self, tokens: list[int]) -> bytes:
        """The bytes of the tokens, concatenated up a tree of halves."""
        if len(tokens) <= self.leaf_chars:
            return self.encoding.decode_bytes(tokens)
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])


def _is_break(text: str, at: int) -> bool:
    return text[at] in " \n" and not text[at - 1].isspace()


def _last_break(text: str, start: int, seam: int, low: int) -> int | None:
    """The last place from ``start`` on, before the seam, where a match always starts; None: look further."""
    return next((i for i in range(seam - 1, max(start, low + 1) - 1, -1) if _is_break(text, i)), low if start == low else None)


def _first_break(text: str, seam: int, end: int, high: int) -> int | None:
    return next((i for i in range(seam + 1, end) if _is_break(text, i)), high if end == high else None)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file of a vocabulary; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def codec(ranks_file: bytes) -> TreeCodec:
    """The codec of a rank file's bytes, built once in each Python process."""
    return TreeCodec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())})


def encode_texts(docs: DataFrame, ranks_file: bytes, key: str = "doc_id", text: str = "text", verify: bool = False) -> DataFrame:
    """Token ids of every text.

    Returns the key, ``n_tokens`` and ``ids``, the token ids as little-endian unsigned 32-bit integers. A null
    text counts as empty and has no tokens; repeated rows stay. No special tokens are added or recognised.
    With ``verify`` every text is decoded again, and one that does not come back unchanged is an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)  # one vocabulary file, whatever the data

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = codec(shared.value)
        for batch in _by_size(batches, 1):
            ids = []
            for value, name in zip(batch.column(1), batch.column(0)):
                own = value.as_py() or ""
                tokens = tree.encode(own)
                if verify and tree.decode(tokens) != own.encode():
                    raise ValueError(f"The text of {name} does not survive encoding and decoding")
                ids.append(np.array(tokens, "<u4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                ["key", "n_tokens", "ids"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encode, f"key {kind}, n_tokens long, ids binary").withColumnRenamed("key", key)


def decode_texts(encoded: DataFrame, ranks_file: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for. Null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks_file)
    at = encoded.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = codec(shared.value)
        for batch in _by_size(batches, at):
            texts = [tree.decode(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded")
    return encoded.drop("decoded").mapInArrow(decode, f"{columns}, decoded binary")


def _by_size(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that about ``BATCH_BYTES`` of the column are in work at once."""
    for batch in batches:
        rows = max(1, int(len(batch) * BATCH_BYTES / max(1, batch.column(column).nbytes)))
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
