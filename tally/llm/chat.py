"""Conversations as training text, with typed content parts, escaped control strings and a loss mask.

The template of a turn is::

    <turn ROLE>
    CONTENT
    </turn>

Attachments stand in the content as ``<media KIND N>``, numbered over the turn. Inside texts a backslash is
doubled and one is put after the ``<`` of anything that would read as a control string, so that the
original texts can always be read back.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
_CONTROL = re.compile(r"\\|<(?=/?(?:turn|media)\b)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn ([^\n]*)>\n(.*)\n</turn>\n", re.DOTALL)
_MEDIA = re.compile(r"<media \w+ \d+>")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else "<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens the parts of one turn, in order, into text and placeholders.

    Attachments get a reference and the number of tokens that their placeholder expands to: one for each
    image patch, a fixed rate for audio, a fixed number for each document page.
    """

    def __init__(self, patch: int = 28, audio_rate: float = 25.0, page_tokens: int = 256):
        self.patch, self.audio_rate, self.page_tokens = patch, audio_rate, page_tokens
        self.pieces: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        kind = part["type"] or "text"
        handler = getattr(self, f"visit_{kind}", None)
        if handler is None:
            raise ValueError(f"Unknown content part type: {kind}")
        handler(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.page_tokens)

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["type"], "ref": part["ref"], "tokens": tokens})
        self.pieces.append(f"<media {part['type']} {len(self.attachments)}>")


def text_part(text: str | Column) -> Column:
    """A plain text column as the content of a turn: one text part."""
    text = F.col(text) if isinstance(text, str) else text
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), none.alias("ref"), none.alias("width"), none.alias("height"), none.alias("seconds"), none.alias("pages"))
    return F.array(part).cast(PART_TYPE)


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts", learn: str = "assistant") -> DataFrame:
    """The formatted text of every turn, as one row for each; in order they make up the training text.

    ``parts`` is an array of content parts (``PART_TYPE``). Returns the conversation and turn keys, ``role``,
    ``segment`` (the formatted turn), ``loss_start`` and ``loss_chars`` (the span of the segment that is learned:
    the content of turns of role ``learn``), ``attachments`` and ``media_tokens``. Null roles, contents and
    texts count as empty, repeated rows stay, and turns without a number come first.
    """
    kinds = {c: turns.schema[c].dataType.simpleString() for c in (conversation, turn)}

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for speaker, content in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                visitor = PartVisitor()
                for part in content or ():
                    if part is not None:
                        visitor.visit(part)
                head, body = f"<turn {escape(speaker or '').replace(chr(10), '<' + chr(92) + 'n')}>\n", "".join(visitor.pieces)
                rows.append((speaker, f"{head}{body}\n</turn>\n", len(head), len(body) if speaker == learn else 0, visitor.attachments, sum(a["tokens"] for a in visitor.attachments)))
            columns = list(zip(*rows)) or [[]] * 6
            media = pa.list_(pa.struct({"kind": pa.string(), "ref": pa.string(), "tokens": pa.int64()}))
            types = (pa.string(), pa.string(), pa.int64(), pa.int64(), media, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["conversation", "turn", "role", "segment", "loss_start", "loss_chars", "attachments", "media_tokens"],
            )

    schema = (
        f"conversation {kinds[conversation]}, turn {kinds[turn]}, role string, segment string, loss_start long, loss_chars long, "
        "attachments array<struct<kind:string,ref:string,tokens:long>>, media_tokens long"
    )
    return turns.select(conversation, turn, role, parts).mapInArrow(flatten, schema).withColumnsRenamed({"conversation": conversation, "turn": turn})


def read_turn(segment: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders of attachments are left out."""
    found = _TURN.fullmatch(segment)
    if not found:
        raise ValueError(f"Not a formatted turn: {segment[:80]!r}")
    return unescape(found[1].replace("<\\n", "\n")), unescape(_MEDIA.sub("", found[2]))


def conversation_digests(segments: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Read the formatted turns back and return one row of digests for each conversation.

    Turns are streamed in order, so that a conversation of any length takes constant memory. Ties in the turn
    number are ordered by role and formatted text.
    """
    kind = segments.schema[conversation].dataType.simpleString()
    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "media_tokens"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def close():
            done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5]))

        def flush():
            types = (key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        for batch in batches:
            key_type = batch.column(0).type
            for key, segment, start, length, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or key != current:
                    if state:
                        close()
                    current, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                role, text = read_turn(segment)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if length:
                    learned = unescape(_MEDIA.sub("", segment[start : start + length]))
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(segment)
                state[5] += tokens
            if done:
                yield flush()
                done.clear()
        if state:
            close()
            yield flush()

    return (
        segments.repartition(conversation)
        .sortWithinPartitions(conversation, turn, "role", "segment")
        .select(conversation, "segment", "loss_start", "loss_chars", "media_tokens")
        .mapInArrow(digest, f"`{conversation}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, media_tokens long")
    )
