"""Token counts that follow edits without encoding a whole text again.

The counts of a text form a segment tree over runs of its pre-tokens: each leaf has the characters and tokens of
one run, each inner node the sums of its two children. An edit finds the leaves that it touches by the character sums,
encodes only these again and updates the sums above them.

Leaves end where a match of the split pattern always starts: before a white space that follows a character
that is not white space. If an edit spoils such a place, the region grows over the next leaf until it ends at one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.byte_pairs import TreeCodec, codec

RUN_CHARS = 256
EDIT_TYPE = "array<struct<start:long,length:long,replacement:string>>"


def _is_break(text: str, at: int) -> bool:
    return at == 0 or at == len(text) or (text[at] in " \n" and not text[at - 1].isspace())


class CountTree:
    """Characters and tokens of a text by runs; node 1 is the root, nodes 2i and 2i + 1 are the children of i."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.first = len(chars) // 2  # the first leaf

    @classmethod
    def build(cls, text: str, tree: TreeCodec, run_chars: int = RUN_CHARS) -> CountTree:
        bounds = [0]
        while bounds[-1] < len(text):
            at = min(len(text), bounds[-1] + run_chars)
            while not _is_break(text, at):
                at += 1
            bounds.append(at)
        runs = len(bounds) - 1
        width = 1 << max(0, runs - 1).bit_length()
        chars, tokens = np.zeros(2 * width, np.int64), np.zeros(2 * width, np.int64)
        chars[width : width + runs] = np.diff(bounds)
        tokens[width : width + runs] = [len(tree.encode(text[a:b])) for a, b in zip(bounds, bounds[1:])]
        level = width
        while level > 1:
            for sums in (chars, tokens):
                sums[level // 2 : level] = sums[level : 2 * level : 2] + sums[level + 1 : 2 * level : 2]
            level //= 2
        return cls(chars, tokens)

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where its run starts."""
        node, start = 1, 0
        while node < self.first:
            node *= 2
            if place - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more_chars
            self.tokens[leaf] += more_tokens
            leaf //= 2

    def edit(self, text: str, start: int, length: int, replacement: str, tree: TreeCodec) -> tuple[str, int]:
        """Replace a stretch of the text; return the new text and how many characters were encoded again."""
        total = len(text)
        start = min(max(start, 0), total)
        end = min(start + max(length, 0), total)
        edited = text[:start] + replacement + text[end:]
        if not total:
            self._set(self.first, len(edited), len(tree.encode(edited)))
            return edited, len(edited)
        low, run_start = self.leaf_at(min(start, total - 1))
        high, last_start = self.leaf_at(max(min(end, total - 1), run_start))
        run_end = last_start + int(self.chars[high])
        moved = len(replacement) - (end - start)
        while not _is_break(edited, run_start):
            low, run_start = self.leaf_at(run_start - 1)
        while not _is_break(edited, run_end + moved):
            high, last_start = self.leaf_at(run_end)
            run_end = last_start + int(self.chars[high])
        region = edited[run_start : run_end + moved]
        for leaf in range(low + 1, high + 1):
            self._set(leaf, 0, 0)
        self._set(low, len(region), len(tree.encode(region)))
        return edited, len(region)


def count_tokens(docs: DataFrame, ranks_file: bytes, text: str = "text") -> DataFrame:
    """Add the count tree of every text, ``run_chars`` and ``run_tokens``, and ``n_tokens``, its root.

    A null text counts as empty. Columns of these names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)
    docs = docs.drop("run_chars", "run_tokens", "n_tokens")
    at = docs.columns.index(text)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = codec(shared.value)
        for batch in batches:
            made = [CountTree.build(x.as_py() or "", tree) for x in batch.column(at)]
            yield _with_trees(batch, made, {"n_tokens": [int(t.tokens[1]) for t in made]})

    return docs.mapInArrow(build, _schema(docs, "n_tokens long"))


def recount_tokens(counted: DataFrame, ranks_file: bytes, edits: str = "edits", text: str = "text") -> DataFrame:
    """Apply edits to texts with a count tree: new ``text``, tree and ``n_tokens``, and ``encoded_chars``.

    ``edits`` has the type ``EDIT_TYPE``: each replaces ``length`` characters from ``start`` on, in the text that the edits
    before it left; what lies beyond the end is cut off. Null edits and replacements count as empty. ``encoded_chars``
    says how many characters were encoded again. A tree whose leaves have outgrown it is rebuilt by ``count_tokens``.
    """
    shared = counted.sparkSession.sparkContext.broadcast(ranks_file)
    rest = counted.drop("run_chars", "run_tokens", "n_tokens", "encoded_chars")
    names = [*rest.columns, "run_chars", "run_tokens"]
    at = rest.columns.index(text)

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = codec(shared.value)
        for batch in batches:
            made, texts, encoded = [], [], []
            for own, wanted, chars, tokens in zip(batch.column(at), batch.column(edits).to_pylist(), batch.column("run_chars"), batch.column("run_tokens")):
                counts = CountTree(*(np.array(x.values.to_numpy(), np.int64) for x in (chars, tokens)))
                new, total = own.as_py(), 0
                for edit in wanted or ():
                    if edit is not None:
                        new, chars_again = counts.edit(new or "", edit["start"] or 0, edit["length"] or 0, edit["replacement"] or "", tree)
                        total += chars_again
                made.append(counts)
                texts.append(new)
                encoded.append(total)
            batch = batch.drop_columns(["run_chars", "run_tokens"])
            batch = batch.set_column(at, text, pa.array(texts, batch.schema.field(at).type))
            yield _with_trees(batch, made, {"n_tokens": [int(t.tokens[1]) for t in made], "encoded_chars": encoded})

    return counted.select(*names).mapInArrow(recount, _schema(rest, "n_tokens long, encoded_chars long"))


def _schema(docs: DataFrame, more: str) -> str:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return f"{columns}, run_chars array<long>, run_tokens array<long>, {more}"


def _with_trees(batch: pa.RecordBatch, trees: list[CountTree], more: dict[str, list[int]]) -> pa.RecordBatch:
    lists = [pa.array([getattr(t, name) for t in trees], pa.list_(pa.int64())) for name in ("chars", "tokens")]
    return pa.RecordBatch.from_arrays(
        [*batch.columns, *lists, *(pa.array(x, pa.int64()) for x in more.values())], [*batch.schema.names, "run_chars", "run_tokens", *more]
    )


def edit_array(*edits: tuple) -> F.Column:
    """A column of edits from (start, length, replacement) columns or values."""
    column = lambda x: x if isinstance(x, F.Column) else F.lit(x)
    return F.array(*(F.struct(*(column(x).alias(n) for x, n in zip(e, ("start", "length", "replacement")))) for e in edits)).cast(EDIT_TYPE)
