"""Word-file counts and the top file per word kept current while corpus lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tally.operators.store import BUCKET, with_bucket
from tally.plans import words as plan
from tally.streaming.changelog import read_latest, read_result, write_changes

CORPUS_SCHEMA = "path string, line_no bigint, line string"


def word_file_counts_stream(corpus_lines: DataFrame) -> DataFrame:
    """Streaming ``word, file, n`` over arriving ``path, line_no, line`` rows."""
    return plan.word_file_counts(plan.corpus_tokens(plan.top_level_files(corpus_lines)))


def _apply_changes(spark: SparkSession, changes: DataFrame, output: str, batch_id: int) -> None:
    """Record changed counts and refresh the top file of every word they touch.

    Counts only grow, so a word's new top file is among its changed files and its previous top.
    """
    changes = with_bucket(changes, "word").persist()
    try:
        write_changes(changes, f"{output}/counts", batch_id)
        touched = changes.select("word").distinct()
        candidates = changes.drop(BUCKET)
        previous = read_latest(spark, f"{output}/top", ["word"], ["file", "n"], before=batch_id, batch=changes)
        if previous is not None:
            candidates = candidates.unionByName(previous.join(touched, "word", "left_semi"))
        write_changes(with_bucket(plan.top_file_per_word(candidates), "word"), f"{output}/top", batch_id)
    finally:
        changes.unpersist()


def start_word_index(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet corpus rows landing in ``source``.

    Writes ``{output}/counts`` (word-file counts) and ``{output}/top`` (top file per word).
    """
    reader = spark.readStream.schema(CORPUS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = word_file_counts_stream(reader.parquet(source))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda changes, batch_id: _apply_changes(spark, changes, output, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_word_file_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current word-file counts of a running word stream: ``word, file, n``."""
    return read_result(spark, f"{output}/counts", "word string, file string, n long", keys=2)


def read_top_file_per_word(spark: SparkSession, output: str) -> DataFrame:
    """The current top file per word of a running word stream: ``word, file, n``."""
    return read_result(spark, f"{output}/top", "word string, file string, n long")
