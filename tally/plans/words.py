"""The word index: for every word of a corpus, the file in which it occurs most.

Input is a DataFrame of corpus lines tagged with their file: ``file, line``. Tokens are the
normalized words of :func:`tally.functions.text.word_tokens`.

Plan shape: tokenize inside the scan's stage, count (word, file) with a map-side partial count,
shuffle once by (word, file), then keep the top file per word with a per-partition partial
top-1 before the second shuffle. A word present in every file therefore moves at most one row
per partition into its final task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import word_tokens
from tally.operators.relational import argmax_by_key
from tally.operators.sketches import approx_distinct


def top_level_files(corpus_lines: DataFrame, folder: str = "corpus") -> DataFrame:
    """Rows of a ``path, line`` table whose path is ``folder/NAME`` with NAME not hidden: ``file, line``.

    Mirrors a folder scan: files in subfolders and names starting with ``_`` or ``.`` are skipped.
    """
    prefix = folder.rstrip("/") + "/"
    name = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    keep = F.col("path").startswith(prefix) & ~name.contains("/") & ~name.rlike("^[_.]") & (name != "")
    return corpus_lines.filter(keep).select(name.alias("file"), "line")


def corpus_tokens(lines: DataFrame) -> DataFrame:
    """One row per kept token: ``file, word`` (repeats kept)."""
    return (
        lines.select("file", F.explode(word_tokens(F.col("line"))).alias("word"))
        .filter(F.col("word") != "")
    )


def word_file_counts(tokens: DataFrame) -> DataFrame:
    """Inverted index with term frequencies: ``word, file, n``."""
    return tokens.groupBy("word", "file").agg(F.count(F.lit(1)).alias("n"))


def top_file_per_word(counts: DataFrame) -> DataFrame:
    """``word, file, n``: the file with the largest count per word; ties to the smallest file name."""
    return argmax_by_key(counts, ["word"], "n", "file").select("word", "file", "n")


def word_totals(tokens: DataFrame) -> DataFrame:
    """Plain word count over all files: ``word, n``."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_file_spread(counts: DataFrame) -> DataFrame:
    """Document frequency from the (word, file) counts: ``word, num_files``."""
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("num_files"))


def approx_distinct_words_per_file(tokens: DataFrame) -> DataFrame:
    """Estimated vocabulary size per file from a sketch of fixed size, merged across partitions: ``file, num_words``."""
    return tokens.groupBy("file").agg(approx_distinct("word").alias("num_words"))


def word_index_lines(top: DataFrame, *keep: str) -> DataFrame:
    """``keep, word, line`` where line is ``word<TAB> <file, n>``."""
    line = F.concat(F.col("word"), F.lit("\t <"), F.col("file"), F.lit(", "), F.col("n").cast("string"), F.lit(">"))
    return top.select(*keep, "word", line.alias("line"))


def tf_idf(counts: DataFrame, num_files: int) -> DataFrame:
    """``word, file, n, num_files, tf_idf`` with ``tf_idf = n * ln(num_files / files containing word)``.

    ``num_files`` is the number of files with at least one token. The document frequency is a
    grouped count joined back by word; a word present in every file scores 0.
    """
    spread = word_file_spread(counts).withColumnRenamed("num_files", "word_files")
    return counts.join(spread, "word").select(
        "word",
        "file",
        "n",
        F.col("word_files").alias("num_files"),
        (F.col("n") * F.log(F.lit(float(num_files)) / F.col("word_files"))).alias("tf_idf"),
    )


def file_languages(catalogue: DataFrame, folder: str = "corpus") -> DataFrame:
    """``file, language`` of the top-level files that the catalogue (``path, language``) lists with a language.

    Regions are left out: ``es-MX`` and ``ES`` are ``es``.
    """
    prefix = folder.rstrip("/") + "/"
    language = F.lower(F.trim(F.substring_index("language", "-", 1)))
    listed = catalogue.filter(F.col("path").startswith(prefix)).select(F.substring("path", len(prefix) + 1, 1 << 30).alias("file"), language.alias("language"))
    return listed.filter("language <> ''").distinct()


def top_file_per_language(counts: DataFrame, languages: DataFrame) -> DataFrame:
    """``language, word, file, n``: the file of each language in which a word occurs most; ties to the smallest name."""
    return argmax_by_key(counts.join(languages, "file"), ["language", "word"], "n", "file").select("language", "word", "file", "n")


def predict_languages(counts: DataFrame, languages: DataFrame) -> DataFrame:
    """``file, listed_language, predicted_language`` by multinomial naive Bayes over the words of the listed files.

    Counts are smoothed by one, and words that no listed file has are skipped. A word that a language lacks adds
    nothing to the sum of logarithms, so only the pairs that occur are joined. Ties go to the smallest code.
    """
    listed = counts.join(languages, "file")
    known = listed.groupBy("word", "language").agg(F.sum("n").alias("c"))
    vocabulary = known.select("word").distinct()
    words = vocabulary.count()
    files = languages.join(counts.select("file").distinct(), "file", "left_semi").groupBy("language").agg(F.count("*").alias("files"))
    totals = known.groupBy("language").agg(F.sum("c").alias("total")).join(files, "language").collect()  # one row per language code
    everything = sum(row.files for row in totals)
    kind = "array<struct<language:string,prior:double,base:double>>"
    models = F.array(*(F.struct(F.lit(row.language), F.lit(math.log(row.files / everything)), F.lit(math.log(row.total + words))) for row in totals)).cast(kind)
    lengths = counts.select("file").distinct().join(counts.join(vocabulary, "word", "left_semi").groupBy("file").agg(F.sum("n").alias("length")), "file", "left")
    hits = counts.join(known, "word").groupBy("file", "language").agg(F.sum(F.col("n") * F.log(F.col("c") + 1.0)).alias("hits"))
    scores = lengths.select("file", F.coalesce("length", F.lit(0)).alias("length"), F.inline_outer(models)).join(hits, ["file", "language"], "left")
    score = F.col("prior") + F.coalesce("hits", F.lit(0.0)) - F.col("length") * F.col("base")
    best = argmax_by_key(scores.withColumn("score", score), ["file"], "score", "language")
    return best.join(languages.withColumnRenamed("language", "listed_language"), "file", "left").select("file", "listed_language", F.col("language").alias("predicted_language"))
