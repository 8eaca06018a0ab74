"""The happiness lexicon and lexicon scores of text.

A token scores the score of the exactly equal lexicon word (case and punctuation matter); misses
and NULL scores add 0, and a text scores the sum over its whitespace-separated tokens, so the
score grows with length. The lexicon is a word list, small enough for Spark to broadcast by its own size
estimate; the token side is then never shuffled for the lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.config import materialize
from tally.functions.numbers import parse_decimal
from tally.functions.text import SCORE_DELIMITERS, score_tokens


def lexicon_entries(raw: DataFrame, word: str = "word", score: str = "happiness_average", order: str = "line_no") -> DataFrame:
    """One score per distinct word (compared exactly), the listing with the largest ``order`` winning.

    ``word, score``: the winner's score text read as a decimal number, NULL when it is NULL,
    empty or not numeric. No header row is skipped.
    """
    return raw.groupBy(word).agg(F.max_by(score, order).alias("_s")).select(
        F.col(word).alias("word"), parse_decimal(F.col("_s")).alias("score")
    )


def lexicon_duplicate_words(raw: DataFrame, word: str = "word", score: str = "happiness_average", order: str = "line_no") -> DataFrame:
    """Words listed more than once: ``word, entries, winning_score, first_line, last_line``."""
    return (
        raw.groupBy(word)
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.max_by(score, order).alias("_s"),
            F.min(order).alias("first_line"),
            F.max(order).alias("last_line"),
        )
        .filter(F.col("entries") >= 2)
        .select(
            F.col(word).alias("word"),
            "entries",
            parse_decimal(F.col("_s")).alias("winning_score"),
            "first_line",
            "last_line",
        )
    )


def token_scores(texts: DataFrame, keys: Sequence[str], lexicon: DataFrame, text: str = "text") -> DataFrame:
    """``keys, at, score``: one row per token with its place in the text; a text without tokens has one row of NULLs."""
    tokens = texts.select(*keys, F.posexplode_outer(score_tokens(F.col(text))).alias("at", "word"))
    scores = lexicon.filter(F.col("score").isNotNull()).select("word", "score")
    return tokens.join(scores, "word", "left").select(*keys, "at", "score")


def text_scores(texts: DataFrame, keys: Sequence[str], lexicon: DataFrame, text: str = "text", out: str = "happiness") -> DataFrame:
    """Sum of token scores per ``keys``: one row per key present in ``texts``, 0.0 without hits.

    ``keys`` may identify a line or any group of lines (an episode, a character). NULL or
    blank text contributes 0.
    """
    return token_scores(texts, keys, lexicon, text).groupBy(*keys).agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias(out))


def line_scores(lines: DataFrame, keys: Sequence[str], lexicon: DataFrame, out: str = "happiness") -> DataFrame:
    """``line_id, keys, out``: the score of each script line, whose copies (same ``line_id``) count once.

    Copies are scored too and the sum is divided by their number, so that only small rows per line are
    shuffled and never a text. ``keys`` are other columns that copies share.
    """
    columns = ["line_id", *(k for k in keys if k != "line_id")]
    copies = F.count_if(F.coalesce(F.col("at"), F.lit(0)) == 0)
    total = F.coalesce(F.sum("score") / copies, F.lit(0.0))
    return token_scores(lines, columns, lexicon).groupBy(*columns).agg(total.alias(out))


def line_copies(lines: DataFrame) -> DataFrame:
    """``line_id, copies`` of the few script lines that a table holds more than once, found by their ids alone."""
    return materialize(lines.groupBy("line_id").agg(F.count("*").alias("copies")).filter("copies > 1"), "copied-lines")


def happiness_totals(lines: DataFrame, key: str, lexicon: DataFrame) -> DataFrame:
    """``key, Happiness``: the score of all script lines of each key, copies of a line (same ``line_id``) counting once.

    The few lines that have copies are found first by their ids alone. Token scores are then summed for each number of
    copies and the sums divided by it, so neither texts nor single lines are shuffled.
    """
    copies = line_copies(lines)
    scores = lexicon.filter("score IS NOT NULL AND word <> ''")
    hits = lines.select("line_id", key, F.explode(F.split("text", SCORE_DELIMITERS)).alias("word")).join(scores, "word").join(copies, "line_id", "left")
    sums = hits.groupBy(key, F.coalesce("copies", F.lit(1)).alias("copies")).agg(F.sum("score").alias("score"))
    none = lines.select(key, F.lit(1).alias("copies"), F.lit(0.0).alias("score")).distinct()  # keys without any scored word
    return sums.union(none).groupBy(key).agg(F.sum(F.col("score") / F.col("copies")).alias("Happiness"))


def lexicon_gaps(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``token, reason, n, plain_score``: tokens of the script lines that have no score, and how often they occur.

    ``reason`` is ``no_score`` for words that the lexicon lists without one, else ``missing``. ``plain_score`` is the score
    that the token would have in lower case and without ASCII punctuation at its ends. Copies of a line count once;
    only the tokens without a score are shuffled to remove them.
    """
    tokens = lines.select("line_id", F.posexplode(score_tokens(F.col("text"))).alias("at", "token"))
    listed = lexicon.select(F.col("word").alias("token"), "score", F.lit(True).alias("listed"))
    gaps = tokens.join(listed, "token", "left").filter("score IS NULL").select("line_id", "at", "token", "listed").distinct()
    reason = F.when(F.col("listed"), "no_score").otherwise("missing").alias("reason")
    plain = F.regexp_replace(F.lower("token"), r"\A\p{Punct}+|\p{Punct}+\z", "")
    counts = gaps.groupBy("token", reason).agg(F.count("*").alias("n")).withColumn("word", plain)
    return counts.join(lexicon, "word", "left").select("token", "reason", "n", F.col("score").alias("plain_score"))
