"""Reports per character and per location, and the quarantine list of orphaned script lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.numbers import parse_decimal
from tally.operators.sketches import approx_distinct
from tally.plans.episodes import known_episode_lines
from tally.plans.lexicon import happiness_totals, line_scores


def character_lines_per_episode(lines: DataFrame) -> DataFrame:
    """``episode_id, character_id, lines`` over distinct lines; NULLs form their own groups."""
    return lines.groupBy("episode_id", "character_id").agg(F.count(F.lit(1)).alias("lines"))


def character_dialogue(lines: DataFrame) -> DataFrame:
    """``character_id, Total_lines, Total_spoken_words`` per speaking character over distinct lines."""
    return (
        lines.filter(F.col("character_id").isNotNull())
        .groupBy("character_id")
        .agg(
            F.count(F.lit(1)).alias("Total_lines"),
            F.sum(parse_decimal(F.col("word_count"))).alias("Total_spoken_words"),
        )
    )


def episodes_per(lines: DataFrame, episodes: DataFrame, key: str) -> DataFrame:
    """``key, num_episodes``: distinct known episodes per non-NULL ``key``.

    Lines are first reduced to distinct (key, episode) pairs, with a map-side partial step, so
    the join with the episodes sees one row per pair however many lines a hot episode holds.
    """
    pairs = (
        lines.filter(F.col(key).isNotNull() & F.col("episode_id").isNotNull())
        .select(key, "episode_id")
        .distinct()
    )
    known = known_episode_lines(pairs, episodes)
    return known.groupBy(key).agg(F.count(F.lit(1)).alias("num_episodes"))


def approx_episodes_per(lines: DataFrame, episodes: DataFrame, key: str) -> DataFrame:
    """Like :func:`episodes_per` with a fixed-size distinct-count sketch per key."""
    known = known_episode_lines(lines.filter(F.col(key).isNotNull()), episodes)
    return known.groupBy(key).agg(approx_distinct("episode_id").alias("num_episodes"))


def happiness_per(lines: DataFrame, lexicon: DataFrame, key: str) -> DataFrame:
    """``key, Happiness``: lexicon score of all distinct lines per non-NULL ``key``.

    ``lines`` may hold copies of a line (same ``line_id``); each line counts once.
    """
    return happiness_totals(lines.filter(F.col(key).isNotNull()), key, lexicon)


def line_happiness(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``line_id, episode_id, happiness`` for every distinct line (copies count once)."""
    return line_scores(lines, ["episode_id"], lexicon)


def script_line_orphans(lines: DataFrame, episodes: DataFrame, characters: DataFrame) -> DataFrame:
    """``line_id, reason, episode_id, character_id`` for lines the episode joins lose.

    ``no_episode``: the episode is NULL or unknown; ``unknown_character``: a non-NULL speaker
    missing from the characters. A line can carry both reasons. ``lines`` may hold copies of a
    line: the anti-joins run first and only the (few) orphan rows are de-duplicated.
    """
    ids = lines.select("line_id", "episode_id", "character_id")
    no_episode = ids.join(episodes.select("episode_id"), "episode_id", "left_anti").withColumn(
        "reason", F.lit("no_episode")
    )
    unknown = (
        ids.filter(F.col("character_id").isNotNull())
        .join(characters.select("character_id"), "character_id", "left_anti")
        .withColumn("reason", F.lit("unknown_character"))
    )
    cols = ["line_id", "reason", "episode_id", "character_id"]
    return no_episode.select(cols).unionByName(unknown.select(cols)).distinct()
