"""Quality rules: fixed limits on text counts, then robust multivariate outliers within each language and source.

The location and spread of a group's text statistics are estimated by the minimum covariance determinant: the
mean and covariance of the share of its texts that lie closest together, found by repeated concentration steps.
A text far from its group by the Mahalanobis distance is rejected. Groups are large sums in Spark, never lists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.config import materialize
from tally.llm.expressions import count_of, let, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of the words
STATISTICS = ("word_length", "symbols", "capitals", "dup_lines", "repeated")
FLOORS = (0.05, 0.03, 0.04, 0.1, 0.1)  # least spread of each statistic, for those that are the same in nearly all texts
CORE = 0.75  # share of a group that the estimate rests on
CORE_FACTOR = 1.42  # makes the covariance of that share of normal data in five dimensions that of all of it
STEPS = 4
MIN_GROUP = 100
MAX_DISTANCE = 9.0


def repeated_words(own: Column, count: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more.

    Windows are sorted by their 64-bit hash, so that equal ones are neighbours.
    """

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(own, i), F.get(own, i + 1), F.get(own, i + 2)).alias("hash"), i.alias("at"))

    def twice(windows: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(windows, i)["hash"] == x["hash"], F.lit(False))
        return F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1))

    found = let(F.sort_array(F.transform(F.sequence(F.lit(0), count - 3), window)), twice)
    places = F.sort_array(F.transform(found, lambda x: x["at"].cast("long")))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
    covered = F.aggregate(places, start, lambda a, x: F.struct((a.n + F.least(F.lit(3), x - a.last)).alias("n"), x.alias("last")), lambda a: a.n)
    return F.when(count >= 4, covered).otherwise(F.lit(0).cast("long"))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of every whole text that the rules rest on, all long; a null text has none.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, and ``n_lines`` (lines with a word) and ``n_capitals``. Columns of these names are replaced.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(own, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words(own), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w, F.size(w)).alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), F.size(F.array_distinct(x)).alias("different")))
    counts = {
        "n_words": F.col("_words.n_words"), "word_chars": F.char_length(own) - count_of(own, " \t\n\x0b\f\r"), "n_symbols": count_of(own, SYMBOLS),
        "n_dup_lines": F.col("_lines.n_lines") - F.col("_lines.different"), "n_repeat_words": F.col("_words.n_repeat_words"), "n_lines": F.col("_lines.n_lines"),
        "n_capitals": count_of(own, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    }
    rest = docs.drop(*counts).withColumns({"_words": of_words, "_lines": of_lines})
    return rest.withColumns({name: value.cast("long") for name, value in counts.items()}).drop("_words", "_lines")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _statistics() -> list[Column]:
    """The counts as shares, by transforms that bring them closer to a normal distribution."""
    chars, count = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(chars / count), F.sqrt(F.col("n_symbols") / chars), F.sqrt(F.col("n_capitals") / chars),
        F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))), F.sqrt(F.col("n_repeat_words") / count),
    ]


def _factors(groups: DataFrame) -> DataFrame:
    """Replace each covariance by its Cholesky factor ``l*``, one column after the other."""
    for i in range(len(STATISTICS)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    return groups


def _with_distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``distance``, squared, of each row from its group's estimate; null where the group has none."""
    size = len(STATISTICS)
    rows = rows.join(groups.select("group", *(f"m{i}" for i in range(size)), *(f"l{i}{j}" for i in range(size) for j in range(i + 1))), "group", "left")
    for i in range(size):
        gap = F.col(STATISTICS[i]) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"z{i}", gap / F.col(f"l{i}{i}"))
    distance = reduce(lambda a, b: a + b, (F.col(f"z{i}") * F.col(f"z{i}") for i in range(size)))
    return rows.withColumn("distance", distance).drop(*(f"{p}{i}" for p in "mz" for i in range(size)), *(f"l{i}{j}" for i in range(size) for j in range(i + 1)))


def _moments(rows: DataFrame) -> DataFrame:
    """Mean and covariance of each group's rows, with the least spread added."""
    size = len(STATISTICS)
    means = [F.avg(name).alias(f"m{i}") for i, name in enumerate(STATISTICS)]
    spreads = [
        (F.covar_pop(STATISTICS[i], STATISTICS[j]) * CORE_FACTOR + (FLOORS[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i in range(size) for j in range(i + 1)
    ]
    return rows.groupBy("group").agg(*means, *spreads)


def group_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``group``: means and Cholesky factors of the covariance.

    Starts from the medians and ends after ``STEPS`` concentration steps, each of which takes the mean and
    covariance of the ``CORE`` share of the group that the last estimate has closest.
    """
    size = len(STATISTICS)
    middle = rows.groupBy("group").agg(*(F.percentile_approx(name, 0.5, 1000).alias(f"m{i}") for i, name in enumerate(STATISTICS)))
    plain = {f"c{i}{j}": F.lit(FLOORS[i] ** 2 if i == j else 0.0) for i in range(size) for j in range(i + 1)}
    groups = materialize(_factors(middle.withColumns(plain)), "outlier-groups")
    for _ in range(STEPS):
        near = _with_distance(rows, groups)
        limits = near.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        groups = materialize(_factors(_moments(near.join(limits, "group").filter("distance <= limit"))), "outlier-groups")
    return groups


def apply_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """Judge every text: the key, the counts of ``text_counts``, ``base_failed``, ``distance`` and ``kept``.

    A text is kept if it passes the fixed limits and is at most ``MAX_DISTANCE`` from its group's estimate. The group is
    the language and source, null being a value like any other; a source with fewer than ``MIN_GROUP`` texts of a language that
    pass the limits is judged with the other small sources of the language, if these are too few as well, with those of all
    such languages, and if even these are too few, by an estimate over all texts. Repeated rows are judged alike.
    """
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("\0"))
    named = docs.select(F.col(key).alias(key), F.col(text).alias("_text"), known(language).alias("_language"), known(source).alias("_source"))
    rows = text_counts(named, "_text").drop("_text").withColumn("base_failed", base_failed())
    rows = materialize(rows.withColumns(dict(zip(STATISTICS, _statistics()))), "text-counts")

    def large(*by: str) -> DataFrame:
        return rows.filter("NOT base_failed").groupBy(*by).count().filter(F.col("count") >= MIN_GROUP).drop("count")

    own = large("_language", "_source").withColumn("group", F.xxhash64("_language", "_source"))
    rows = rows.join(own, ["_language", "_source"], "left")
    languages = rows.filter("NOT base_failed AND group IS NULL").groupBy("_language").count().filter(F.col("count") >= MIN_GROUP)
    rows = rows.join(languages.select("_language", F.xxhash64("_language").alias("of_language")), "_language", "left")
    rows = rows.withColumn("group", F.coalesce("group", "of_language", F.lit(0).cast("long"))).drop("of_language")
    judged = rows.filter("NOT base_failed").select("group", *STATISTICS)
    if 0 < judged.filter("group = 0").count() < MIN_GROUP:
        judged = judged.filter("group <> 0").union(judged.withColumn("group", F.lit(0).cast("long")))
    rows = _with_distance(rows, group_estimates(judged)).withColumn("distance", F.sqrt("distance"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return rows.withColumn("kept", kept).drop("_language", "_source", "group", *STATISTICS)
