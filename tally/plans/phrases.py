"""Phrase search over a text corpus, by the places of words in each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.config import materialize
from tally.functions.text import loose_words

LINES_IN_BLOCK = 10_000


def normalized_phrases(phrases: DataFrame) -> DataFrame:
    """The different phrases of a one-column table as search words joined by blanks: ``phrase``; empty ones go."""
    return phrases.select(F.array_join(loose_words(F.col(phrases.columns[0])), " ").alias("phrase")).filter("phrase <> ''").distinct()


def _line_starts(lines: DataFrame) -> DataFrame:
    """``file, line_no, start``: the number of words of the file before each line, counted by blocks of lines."""
    counts = lines.select("file", "line_no", F.size("words").alias("n"), F.floor(F.col("line_no") / LINES_IN_BLOCK).alias("block"))
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("file", "block").agg(F.sum("n").alias("n"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("n").over(earlier("file", "block")), F.lit(0)).alias("blocks_before"))
    inside = F.coalesce(F.sum("n").over(earlier("file", "block", "line_no")), F.lit(0))
    return counts.withColumn("inside", inside).join(blocks, ["file", "block"]).select("file", "line_no", (F.col("blocks_before") + F.col("inside")).alias("start"))


def phrase_search(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase, file, occurrences, score``: the files that hold each phrase, with a BM25 score of how well they fit.

    ``lines`` has ``file, line_no, line``, each line once; ``phrases`` is a one-column table. Case, punctuation at the ends of words and line
    ends do not matter. Only words of the phrases are given places. The rarest word of a phrase says where it may
    start, and only there are its other words looked up, so common words cost little.
    """
    phrases = materialize(normalized_phrases(phrases), "phrases")
    wanted = phrases.select("phrase", F.posexplode(F.split("phrase", " ")).alias("at", "word"))
    lines = lines.select("file", "line_no", loose_words(F.col("line")).alias("words"))
    found = lines.select("file", "line_no", F.posexplode("words").alias("i", "word")).join(wanted.select("word").distinct(), "word", "left_semi")
    places = found.join(_line_starts(lines), ["file", "line_no"]).select("word", "file", (F.col("start") + F.col("i")).alias("place"))
    places = materialize(places, "word-places")

    rarest = wanted.join(places.groupBy("word").agg(F.count("*").alias("n")), "word", "left").groupBy("phrase").agg(
        F.min_by(F.struct("word", "at"), F.struct(F.coalesce("n", F.lit(0)), "at")).alias("rarest"), F.count("*").alias("length")
    )
    starts = places.join(rarest.select("phrase", "length", "rarest.*"), "word").select("phrase", "length", "file", (F.col("place") - F.col("at")).alias("start"))
    needed = starts.join(wanted, "phrase").select("phrase", "length", "file", "start", "word", (F.col("start") + F.col("at")).alias("place"))
    whole = needed.join(places, ["word", "file", "place"]).groupBy("phrase", "length", "file", "start").agg(F.count("*").alias("met")).filter("met = length")
    hits = materialize(whole.groupBy("phrase", "file").agg(F.count("*").alias("occurrences")), "phrase-files")

    sizes = lines.groupBy("file").agg(F.sum(F.size("words")).alias("length")).filter("length > 0")
    sizes = materialize(sizes, "file-lengths")
    corpus = sizes.agg(F.count("*").alias("files"), F.avg("length").alias("mean"))  # one row
    spread = hits.groupBy("phrase").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.col("files") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damped = F.col("occurrences") * 2.2 / (F.col("occurrences") + 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean")))
    return hits.join(spread, "phrase").join(sizes, "file").crossJoin(F.broadcast(corpus)).select("phrase", "file", "occurrences", (rarity * damped).alias("score"))
