"""Per-episode features of TV scripts and their correlation with the episode rating.

Inputs: ``episodes`` (``episode_id, imdb_rating``; one row per episode), ``lines`` (script lines
with ``line_id, episode_id, character_id, location_id, text, word_count``; copies of a line share
``line_id``), ``characters`` (``character_id, gender``; a character listed twice counts twice)
and ``lexicon`` (``word, score``).

Every feature is one grouped aggregate over the lines followed by an inner join with the
episodes, so lines of unknown or NULL episodes drop out and the rating rides along. Map-side
partial aggregation keeps a hot episode, character or location cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.config import checkpoint_root
from tally.functions.numbers import parse_decimal
from tally.operators import stats
from tally.operators.relational import category_counts, distinct_copies, join_aggregates
from tally.plans.lexicon import happiness_totals, line_scores, token_scores

CAST_FEATURES = ["count", "female_characters", "male_characters"]
DIALOGUE_FEATURES = ["Total_spoken_words", "Total_lines"]
ALL_FEATURES = [
    "num_locations",
    "count",
    "male_characters",
    "female_characters",
    "Total_spoken_words",
    "Total_lines",
    "Happiness",
]


def distinct_lines(lines: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Each script line once with ``line_id`` and ``columns`` (copies share ``line_id`` and all fields)."""
    return distinct_copies(lines, ["line_id"], columns or lines.columns)


def attach_rating(episodes: DataFrame, features: DataFrame) -> DataFrame:
    """Features of known episodes with the rating in front; unmatched rows of either side vanish."""
    return episodes.select("episode_id", F.col("imdb_rating").cast("double")).join(features, "episode_id", "inner")


def known_episode_lines(lines: DataFrame, episodes: DataFrame) -> DataFrame:
    """Lines whose episode is listed in ``episodes``."""
    return lines.join(episodes.select("episode_id"), "episode_id", "left_semi")


def episode_locations(episodes: DataFrame, lines: DataFrame) -> DataFrame:
    """``episode_id, imdb_rating, num_locations``: distinct non-NULL locations per episode."""
    located = lines.filter(F.col("episode_id").isNotNull() & F.col("location_id").isNotNull())
    counts = located.groupBy("episode_id").agg(F.count_distinct("location_id").alias("num_locations"))
    return attach_rating(episodes, counts)


def episode_appearances(episodes: DataFrame, lines: DataFrame, characters: DataFrame) -> DataFrame:
    """``episode_id, character_id, gender``: one row per known pair and matching character row."""
    pairs = (
        lines.filter(F.col("episode_id").isNotNull() & F.col("character_id").isNotNull())
        .select("episode_id", "character_id")
        .distinct()
    )
    known = known_episode_lines(pairs, episodes)
    return known.join(characters.select("character_id", "gender"), "character_id", "inner").select(
        "episode_id", "character_id", "gender"
    )


def episode_gender_counts(appearances: DataFrame) -> DataFrame:
    """``episode_id, count, male_characters, female_characters, other_characters`` for every episode."""
    counts = category_counts(
        appearances, ["episode_id"], "gender", {"male_characters": "m", "female_characters": "f"}
    )
    return counts.withColumn(
        "other_characters", F.col("count") - F.col("male_characters") - F.col("female_characters")
    )


def episode_cast(episodes: DataFrame, lines: DataFrame, characters: DataFrame) -> DataFrame:
    """``episode_id, imdb_rating, count, male_characters, female_characters`` for mixed-gender casts."""
    counts = category_counts(
        episode_appearances(episodes, lines, characters),
        ["episode_id"],
        "gender",
        {"male_characters": "m", "female_characters": "f"},
    ).filter((F.col("male_characters") >= 1) & (F.col("female_characters") >= 1))
    return attach_rating(episodes, counts).select(
        "episode_id", "imdb_rating", "count", "male_characters", "female_characters"
    )


def episode_dialogue(episodes: DataFrame, lines: DataFrame) -> DataFrame:
    """``episode_id, imdb_rating, Total_spoken_words, Total_lines`` over distinct lines.

    The word total sums ``word_count`` read as a number; NULL, empty and non-numeric values are
    skipped, and the total is NULL when none is numeric. No text is tokenized.
    """
    totals = distinct_lines(lines, ("episode_id", "word_count")).groupBy("episode_id").agg(
        F.sum(parse_decimal(F.col("word_count"))).alias("Total_spoken_words"),
        F.count(F.lit(1)).alias("Total_lines"),
    )
    return attach_rating(episodes, totals)


def episode_happiness(episodes: DataFrame, lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``episode_id, imdb_rating, Happiness``: lexicon score of all distinct lines of the episode."""
    return attach_rating(episodes, happiness_totals(lines, "episode_id", lexicon))


def episode_speech(episodes: DataFrame, lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The columns of :func:`episode_dialogue` and :func:`episode_happiness` from one pass over the lines."""
    spoken = lines.select("line_id", "episode_id", "text", parse_decimal(F.col("word_count")).alias("words"))
    totals = line_scores(spoken, ["episode_id", "words"], lexicon).groupBy("episode_id").agg(
        F.sum("words").alias("Total_spoken_words"), F.count(F.lit(1)).alias("Total_lines"), F.sum("happiness").alias("Happiness")
    )
    return attach_rating(episodes, totals)


def happiness_per_word(dialogue: DataFrame, happiness: DataFrame) -> DataFrame:
    """``episode_id, imdb_rating, Happiness, Total_spoken_words, happiness_per_word``.

    The summed happiness grows with episode length; dividing by the spoken word total gives a
    length-free score (NULL when the word total is NULL or 0).
    """
    joined = happiness.join(dialogue.select("episode_id", "Total_spoken_words"), "episode_id")
    return joined.select(
        "episode_id",
        "imdb_rating",
        "Happiness",
        "Total_spoken_words",
        F.when(F.col("Total_spoken_words") != 0, F.col("Happiness") / F.col("Total_spoken_words")).alias(
            "happiness_per_word"
        ),
    )


def feature_tables(episodes: DataFrame, lines: DataFrame, characters: DataFrame, lexicon: DataFrame) -> list[tuple[DataFrame, list[str]]]:
    """The feature tables, each with ``episode_id`` and ``imdb_rating``, and the features that they hold."""
    return [
        (episode_locations(episodes, lines), ["num_locations"]),
        (episode_cast(episodes, lines, characters), CAST_FEATURES),
        (episode_speech(episodes, lines, lexicon), [*DIALOGUE_FEATURES, "Happiness"]),
    ]


def episode_features(tables: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """All features in one row per episode present in every feature table."""
    (first, _), *rest = tables
    aligned = join_aggregates([first, *(table.drop("imdb_rating") for table, _ in rest)], "episode_id")
    return aligned.select("episode_id", "imdb_rating", *ALL_FEATURES)


def rating_vs(table: DataFrame, features: list[str]) -> DataFrame:
    """Pearson correlation of ``imdb_rating`` with each feature of one feature table."""
    return stats.pearson(table, "imdb_rating", features)


def rating_correlations(tables: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """The seven rating correlations, each over its own feature table: ``feature, pearson_r, n``."""
    return reduce(DataFrame.unionByName, (rating_vs(table, names) for table, names in tables))


def rating_pairs(tables: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """``feature, episode_id, y, x``: the rating and the value of every feature of each episode, one under the other."""
    cells = lambda names: F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("x")) for name in names))
    stacked = (table.select("episode_id", F.col("imdb_rating").cast("double").alias("y"), F.inline(cells(names))) for table, names in tables)
    return reduce(DataFrame.unionByName, stacked).select("feature", "episode_id", "y", "x")


def rating_spearman(tables: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Spearman rank correlation of the rating with each of the seven features, each over its own table.

    All pairs are ranked together, keyed by feature. They are checkpointed into the session's
    checkpoint folder, so the ranking passes do not rescan the script lines.
    """
    pairs = rating_pairs(tables)
    checkpoint_root(pairs.sparkSession)
    return stats.spearman_by(pairs.checkpoint(), "feature", "y", "x")


def features_by_season(episodes: DataFrame, tables: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """``season, feature, mean_rating, mean_value, pearson_r, n``: each feature against the rating within every season.

    ``episodes`` has ``episode_id, season``; episodes without a season form one group. The means and the
    correlation are over the episodes of the season that have both the rating and the feature.
    """

    def of_table(table: DataFrame, names: list[str]) -> DataFrame:
        cells = []
        for name in names:
            paired = F.col("imdb_rating").isNotNull() & F.col(name).isNotNull()
            r, n = stats.pearson_parts(F.col("imdb_rating"), F.col(name))
            means = [F.avg(F.when(paired, F.col(c).cast("double"))) for c in ("imdb_rating", name)]
            cells.append(F.struct(F.lit(name).alias("feature"), means[0].alias("mean_rating"), means[1].alias("mean_value"), r.alias("pearson_r"), n.alias("n")))
        rows = table.join(episodes.select("episode_id", "season"), "episode_id")
        return rows.groupBy("season").agg(F.array(*cells).alias("_rows")).select("season", F.inline("_rows"))

    return reduce(DataFrame.unionByName, (of_table(table, names) for table, names in tables))


def mood_arc(episodes: DataFrame, lines: DataFrame, lexicon: DataFrame, parts: int = 10) -> DataFrame:
    """``episode_id, part, mean_happiness, scored_words``: mean word score in successive parts of each known episode.

    An episode's lines, stage directions included, are dealt to the parts in order of ``line_number`` and ``line_id``.
    Tokens are scored before the lines are put in order, so only one small row per line moves.
    """
    keys = ["line_id", "episode_id", "line_number"]
    copies = F.count_if(F.coalesce(F.col("at"), F.lit(0)) == 0)
    scores = token_scores(known_episode_lines(lines, episodes), keys, lexicon).groupBy(*keys).agg(
        (F.sum("score") / copies).alias("total"), (F.count("score") / copies).cast("long").alias("words")
    )
    episode = Window.partitionBy("episode_id")
    place = F.row_number().over(episode.orderBy("line_number", "line_id"))
    part = F.floor((place - 1) * parts / F.count("*").over(episode)) + 1
    totals = scores.withColumn("part", part).groupBy("episode_id", "part").agg(F.sum("total").alias("total"), F.sum("words").alias("scored_words"))
    return totals.select("episode_id", "part", F.try_divide("total", "scored_words").alias("mean_happiness"), "scored_words")
