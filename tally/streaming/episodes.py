"""Per-episode dialogue totals and happiness kept current while script lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.numbers import parse_decimal
from tally.plans.episodes import attach_rating, known_episode_lines
from tally.plans.lexicon import text_scores
from tally.streaming.changelog import read_result, write_changes

LINE_SCHEMA = (
    "line_id bigint, episode_id bigint, line_number bigint, raw_text string, offset_ms bigint, "
    "is_spoken boolean, character_id bigint, location_id bigint, raw_character string, "
    "raw_location string, spoken_text string, text string, word_count string"
)


def _distinct_lines(lines: DataFrame) -> DataFrame:
    # Lines arrive in any order, so copies can be far apart: the set of seen line ids is kept
    # in the state store (use the RocksDB provider for large states).
    return lines.dropDuplicates(["line_id"])


def episode_dialogue_stream(lines: DataFrame, episodes: DataFrame) -> DataFrame:
    """Streaming ``episode_id, Total_spoken_words, Total_lines`` of known episodes."""
    known = known_episode_lines(_distinct_lines(lines), episodes)
    return known.groupBy("episode_id").agg(
        F.sum(parse_decimal(F.col("word_count"))).alias("Total_spoken_words"),
        F.count(F.lit(1)).alias("Total_lines"),
    )


def episode_happiness_stream(lines: DataFrame, episodes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Streaming ``episode_id, Happiness`` of known episodes."""
    known = known_episode_lines(_distinct_lines(lines).select("line_id", "episode_id", "text"), episodes)
    return text_scores(known, ["episode_id"], lexicon, out="Happiness")


def _start(frame: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        frame.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda changes, batch_id: write_changes(changes, output, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def start_episode_dialogue(
    spark: SparkSession, source: str, episodes: DataFrame, output: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start per-episode dialogue totals over script-line Parquet files landing in ``source``."""
    lines = _reader(spark, max_files_per_trigger).parquet(source)
    return _start(episode_dialogue_stream(lines, episodes), output, checkpoint, available_now)


def start_episode_happiness(
    spark: SparkSession, source: str, episodes: DataFrame, lexicon: DataFrame, output: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start per-episode happiness over script-line Parquet files landing in ``source``."""
    lines = _reader(spark, max_files_per_trigger).parquet(source)
    return _start(episode_happiness_stream(lines, episodes, lexicon), output, checkpoint, available_now)


def read_episode_dialogue(spark: SparkSession, output: str, episodes: DataFrame) -> DataFrame:
    """Current ``episode_id, imdb_rating, Total_spoken_words, Total_lines`` of a running stream."""
    return attach_rating(episodes, read_result(spark, output, "episode_id long, Total_spoken_words double, Total_lines long"))


def read_episode_happiness(spark: SparkSession, output: str, episodes: DataFrame) -> DataFrame:
    """Current ``episode_id, imdb_rating, Happiness`` of a running stream."""
    return attach_rating(episodes, read_result(spark, output, "episode_id long, Happiness double"))
