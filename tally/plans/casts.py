"""Who belongs to the cast: regular characters by season, their typical phrases, and how ratings move with them."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.config import materialize
from tally.functions.text import SCORE_DELIMITERS, loose_words
from tally.plans.lexicon import line_copies


def season_cast_changes(appearances: DataFrame, episodes: DataFrame, share: float = 0.5) -> DataFrame:
    """``season, character_id, change, episodes_before, episodes``: who joined or left the regular cast since the season before.

    ``appearances`` has ``episode_id, character_id``, ``episodes`` ``episode_id, season``. A character is regular in a season
    if it appears in at least ``share`` of the season's episodes that have a cast. Episodes without a season do not count.
    The first season has no changes.
    """
    cast = appearances.select("episode_id", "character_id").distinct().join(episodes.filter("season IS NOT NULL"), "episode_id")
    cast = materialize(cast.select("season", "episode_id", "character_id"), "season-cast")
    seasons = cast.groupBy("season").agg(F.count_distinct("episode_id").alias("total"))
    in_order = Window.orderBy("season")  # a row for each season
    seasons = seasons.withColumns({"before": F.lag("season").over(in_order), "after": F.lead("season").over(in_order)})
    counts = cast.groupBy("season", "character_id").agg(F.count("*").alias("episodes")).join(seasons, "season")
    counts = counts.withColumn("regular", F.col("episodes") >= share * F.col("total"))
    now = counts.filter("before IS NOT NULL").select("season", "character_id", "episodes", "regular")
    before = counts.filter("after IS NOT NULL").select(F.col("after").alias("season"), "character_id", F.col("episodes").alias("episodes_before"), F.col("regular").alias("was_regular"))
    both = now.join(before, ["season", "character_id"], "full").fillna(0, ["episodes", "episodes_before"]).fillna(False, ["regular", "was_regular"])
    change = F.when(F.col("regular"), "joined").otherwise("left")
    return both.filter("regular <> was_regular").select("season", "character_id", change.alias("change"), "episodes_before", "episodes")


def catchphrases(lines: DataFrame, sizes: tuple[int, ...] = (2, 3, 4), min_uses: int = 3, min_score: float = 10.83) -> DataFrame:
    """``character_id, phrase, uses, all_uses, score``: phrases that a character says far more often than the others do.

    ``lines`` has ``line_id, character_id, text``; copies of a line count once, and lines without a speaker do not. A phrase is a run of words
    of one line. ``score`` is the log-likelihood ratio of the character's share of the phrase against that of phrases of
    the same length; 10.83 is passed by chance once in a thousand.
    """
    words = lines.filter("character_id IS NOT NULL").join(line_copies(lines), "line_id", "left").select(
        "character_id", F.coalesce("copies", F.lit(1)).alias("copies"), loose_words(F.col("text"), SCORE_DELIMITERS).alias("words")
    )

    def runs(size: int):
        starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(F.lit(size).alias("size"), F.array_join(F.slice("words", i, size), " ").alias("phrase")))

    found = words.select("character_id", "copies", F.inline(F.concat(*map(runs, sizes))))
    counts = found.groupBy("character_id", "size", "phrase", "copies").agg(F.count("*").alias("n"))
    uses = counts.groupBy("character_id", "size", "phrase").agg(F.sum(F.col("n") / F.col("copies")).cast("long").alias("uses"))
    uses = materialize(uses, "phrase-uses")
    spoken = uses.groupBy("character_id", "size").agg(F.sum("uses").alias("spoken"))
    spoken = spoken.withColumn("all_spoken", F.sum("spoken").over(Window.partitionBy("size")))  # a row for each character and length
    often = uses.groupBy("size", "phrase").agg(F.sum("uses").alias("all_uses"), F.max("uses").alias("most")).filter(F.col("most") >= min_uses)
    rows = uses.filter(F.col("uses") >= min_uses).join(often, ["size", "phrase"]).join(spoken, ["character_id", "size"])

    k, n, both, total = (F.col(name).cast("double") for name in ("uses", "spoken", "all_uses", "all_spoken"))
    term = lambda seen, of_phrase, of_speaker: F.when(seen > 0, seen * F.log(seen * total / (of_phrase * of_speaker))).otherwise(0.0)
    score = 2 * (term(k, both, n) + term(n - k, total - both, n) + term(both - k, both, total - n) + term(total - n - both + k, total - both, total - n))
    rows = rows.filter(k * total > both * n).withColumn("score", score).filter(F.col("score") >= min_score)
    return rows.select("character_id", "phrase", "uses", "all_uses", "score")


def cast_combinations(appearances: DataFrame, share: float = 0.5) -> DataFrame:
    """``characters, num_episodes``: the largest groups of two or more characters who share at least ``share`` of all episodes.

    ``appearances`` has ``episode_id, character_id``. Groups are frequent item sets, found by FP-growth; one that is part of a
    larger such group is left out. Their number can double with every further character who is in most episodes.
    """
    casts = materialize(appearances.groupBy("episode_id").agg(F.collect_set("character_id").alias("items")), "casts")
    sets = FPGrowth(itemsCol="items", minSupport=share).fit(casts).freqItemsets
    groups = materialize(sets.filter(F.size("items") > 1).select(F.sort_array("items").alias("characters"), F.col("freq").alias("num_episodes")), "groups")
    smaller = groups.select(F.explode(F.transform("characters", lambda one: F.array_remove("characters", one))).alias("characters"))
    return groups.join(smaller.distinct(), "characters", "left_anti")


def rating_effects(appearances: DataFrame, episodes: DataFrame, weight: float = 1.0, exact_up_to: int = 4096) -> DataFrame:
    """``character_id, num_episodes, effect``: rating points that go with a character, the rest of the cast being equal.

    ``appearances`` has ``episode_id, character_id``, ``episodes`` ``episode_id, imdb_rating``; episodes without a rating or a cast
    do not count. The effects are those of a ridge regression: they minimize the squared errors of the ratings plus ``weight`` times the squared
    effects. A character who is in every episode cannot be told from the base rating and has a null effect. Up to
    ``exact_up_to`` characters the equations are solved directly, beyond by iteration. The driver holds one number for each character.
    """
    rated = episodes.select("episode_id", F.col("imdb_rating").cast("double").alias("rating")).filter("rating IS NOT NULL")
    pairs = materialize(appearances.select("episode_id", "character_id").distinct().join(rated, "episode_id"), "rated-appearances")
    total = pairs.select("episode_id").distinct().count()
    counts = materialize(pairs.groupBy("character_id").agg(F.count("*").alias("num_episodes")), "rated-episodes")
    size = counts.filter(F.col("num_episodes") < total).count()
    if not size:
        return counts.withColumn("effect", F.lit(None).cast("double"))
    told_apart = F.when(F.col("num_episodes") < total, F.col("character_id").cast("string"))
    casts = pairs.join(counts, "character_id").groupBy("episode_id", "rating").agg(F.collect_list(told_apart).alias("cast"))
    casts = materialize(casts, "rated-casts")
    direct = size <= exact_up_to
    # The solvers divide the penalty by the spread of the ratings, each by its own kind of it.
    spread = casts.agg((F.stddev_pop if direct else F.stddev_samp)("rating")).first()[0]
    words = CountVectorizer(inputCol="cast", outputCol="features", vocabSize=size, binary=True).fit(casts)
    model = LinearRegression(
        labelCol="rating", regParam=weight * spread / total, standardization=False, solver="normal" if direct else "l-bfgs", maxIter=1000, tol=1e-14
    ).fit(words.transform(casts))
    effects = casts.sparkSession.createDataFrame(list(zip(words.vocabulary, model.coefficients.toArray().tolist())), "name string, effect double")
    return counts.join(effects, F.col("character_id").cast("string") == F.col("name"), "left").select("character_id", "num_episodes", "effect")
