"""Personal data in texts: fixed patterns, and secrets found by the words that introduce them.

The fixed patterns cover e-mail and IP addresses, payment cards and phone numbers. Secrets have no common form, so
they are bootstrapped: strings that can only be keys (long hexadecimal ones) and the matches of the fixed patterns are
seeds, and the words before them become patterns. A pattern is trusted as far as the strings that it introduces are known, and a string that a trusted
pattern introduces becomes known, round by round. Patterns trusted in the end point out secrets of any form.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.config import materialize
from tally.llm.expressions import count_of, let

KINDS = ("email", "ip", "card", "phone", "secret")
# Possessive quantifiers and look-behinds keep the matches as they are and the time linear in the text.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IDENTIFIER = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{6,}+"
KEY = "^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"
INTRODUCTION = r"((?:[^\x20\x09-\x0D]+[\x20\x09-\x0D]+){2}[^\x20\x09-\x0D]*)$"
INTRODUCTION_CHARS = 60
ROUNDS = 3
MIN_SUPPORT = 5
TRUSTED = 0.8

DIGITS = "0123456789"
SPAN = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str, row: Callable[[Column, Column, Column, Column], Column], kind: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """``row(start, end, match, text before it)`` of every valid match, from the first on and without overlap."""
    none = F.array().cast(kind)

    def placed(found: Column) -> Column:
        def walk(gaps: Column) -> Column:
            def step(done: Column, i: Column) -> Column:
                start = done["at"] + F.char_length(F.get(gaps, i))
                match = F.get(found, i)
                end = start + F.char_length(match)
                new = F.array(row(start, end, match, F.get(gaps, i))).cast(kind)
                return F.struct(end.alias("at"), F.concat(done["rows"], F.when(valid(match), new).otherwise(none) if valid else new).alias("rows"))

            first = F.struct(F.lit(0).alias("at"), none.alias("rows"))
            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), first, step, lambda done: done["rows"])

        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), walk)).otherwise(none)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def fixed_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start and then kind; a match that fails its test is dropped."""
    digits = lambda x: F.regexp_replace(x, "[^0-9]", "")
    tests = (
        (EMAIL, "@", None),
        (IP, ".", lambda x: F.forall(F.split(x, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))),
        (CARD, None, lambda x: F.call_function("luhn_check", digits(x))),
        (PHONE, "+", lambda x: count_of(x, DIGITS).between(10, 15)),
    )
    spans = []
    for kind, (pattern, needs, valid) in enumerate(tests):
        found = _matches(text, pattern, lambda start, end, match, before, kind=kind: F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")), SPAN, valid)
        spans.append(F.when(F.contains(text, F.lit(needs)), found).otherwise(F.array().cast(SPAN)) if needs else found)
    return F.array_sort(F.concat(*spans))


def _introduction(before: Column) -> Column:
    return F.regexp_extract(F.lower(F.right(before, F.lit(INTRODUCTION_CHARS))), INTRODUCTION, 1)


def introduced(text: Column, spans: Column) -> Column:
    """The ``value`` of each span and the ``words`` that introduce it, as ``identifiers`` has them."""

    def row(span: Column) -> Column:
        low = F.greatest(span["start"] - INTRODUCTION_CHARS, F.lit(0))
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        return F.struct(value.alias("value"), _introduction(F.substring(text, low + 1, span["start"] - low)).alias("words"))

    return F.transform(spans, row)


def identifiers(text: Column) -> Column:
    """Strings that could be secrets, with their place and what introduces them: the two words before and any sign between."""
    kind = "array<struct<start:int,end:int,value:string,words:string>>"

    def row(start, end, match, before):
        return F.struct(start.alias("start"), end.alias("end"), match.alias("value"), _introduction(before).alias("words"))

    return _matches(text, IDENTIFIER, row, kind)


def trusted_introductions(mentions: DataFrame) -> DataFrame:
    """The ``words`` that introduce secrets, scored over the graph of introductions and the values that they introduce.

    An introduction needs ``MIN_SUPPORT`` different values, of which the share ``TRUSTED`` is known.
    """
    graph = materialize(mentions.filter("words <> ''").groupBy("words", "value").agg(F.max("key_like").alias("known")), "introductions")
    for _ in range(ROUNDS):
        scores = graph.groupBy("words").agg(F.count("*").alias("support"), F.avg(F.col("known").cast("double")).alias("score"))
        trusted = materialize(scores.filter((F.col("support") >= MIN_SUPPORT) & (F.col("score") >= TRUSTED)).select("words"), "trusted-introductions")
        learned = graph.join(trusted, "words", "left_semi").select("value").distinct().withColumn("learned", F.lit(True))
        graph = materialize(graph.join(learned, "value", "left").select("words", "value", (F.col("known") | F.col("learned").isNotNull()).alias("known")), "introductions")
    return trusted


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The spans of personal data in every whole text: the key, ``fixed`` and ``spans``.

    Both are arrays of ``start, kind, end`` in characters from 0, the end excluded, by start and then kind; ``kind`` is a place in
    ``KINDS``. ``fixed`` has those of the fixed patterns, ``spans`` has these and the secrets. A null text has none. Rows
    repeated with their key have the same spans; in rows without a key only the fixed patterns are found.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    fixed = let(fixed_spans(own), lambda spans: F.struct(spans.alias("fixed"), introduced(own, spans).alias("seeds")))
    rows = materialize(docs.select(F.col(key).alias("key"), fixed.alias("found"), identifiers(own).alias("mentions")), "personal-data").select("key", "found.*", "mentions")
    apart = lambda m: m["value"].rlike(KEY) | ~F.exists("fixed", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    mentions = rows.filter("key IS NOT NULL AND size(mentions) > 0").select("key", F.inline(F.filter("mentions", apart))).withColumn("key_like", F.col("value").rlike(KEY))
    seeds = rows.filter("key IS NOT NULL AND size(seeds) > 0").select(F.inline("seeds")).select("words", "value", F.lit(True).alias("key_like"))
    trusted = trusted_introductions(mentions.select("words", "value", "key_like").union(seeds)).withColumn("trusted", F.lit(True))
    secrets = mentions.join(trusted, "words", "left").filter("key_like OR trusted")
    span = F.struct("start", F.lit(KINDS.index("secret")).alias("kind"), "end")
    secrets = secrets.groupBy("key").agg(F.collect_set(span).cast(SPAN).alias("secrets"))
    spans = F.when(F.col("secrets").isNull(), F.col("fixed")).otherwise(F.array_sort(F.concat("fixed", "secrets")))
    return rows.select("key", "fixed").join(secrets, "key", "left").select(F.col("key").alias(key), "fixed", spans.alias("spans"))


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
