"""The word index over the ``corpus_lines`` table, and the whole word job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.config import materialize, scratch_path
from tally.operators.sketches import heavy_hitters
from tally.operators import store as store_ops
from tally.plans import phrases
from tally.plans import words as plan
from tally.sinks.text import write_range_files, write_sorted_single_file, write_word_index
from tally.sources.tables import read_table
from tally.sources.text import scan_corpus, scan_numbered_lines


def corpus_files(spark: SparkSession, tables: str) -> DataFrame:
    """The lines of the top-level, non-hidden files of ``corpus_lines``: ``file, line``."""
    return plan.top_level_files(read_table(spark, tables, "corpus_lines").select("path", "line"))


def _tokens(spark: SparkSession, tables: str) -> DataFrame:
    return plan.corpus_tokens(corpus_files(spark, tables))


def corpus_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized tokens tagged with their file: ``file, word``."""
    return _tokens(spark, tables)


def word_file_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every word in every file: ``word, file, n``."""
    return plan.word_file_counts(_tokens(spark, tables))


def top_file_per_word(spark: SparkSession, tables: str) -> DataFrame:
    """The file where each word occurs most and its count there: ``word, file, n``."""
    return plan.top_file_per_word(word_file_counts(spark, tables))


def corpus_word_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Plain word count: ``word, n``."""
    return plan.word_totals(_tokens(spark, tables))


def word_file_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Number of files each word occurs in: ``word, num_files``."""
    return plan.word_file_spread(word_file_counts(spark, tables))


def word_file_tfidf(spark: SparkSession, tables: str) -> DataFrame:
    """Term frequency times inverse document frequency of every (word, file) pair.

    Ranks the words that characterize a file above words common to all files.
    """
    counts = materialize(word_file_counts(spark, tables), "word-file-counts")
    total_files = counts.select("file").distinct().count()
    return plan.tf_idf(counts, total_files)


def approx_distinct_words_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated vocabulary size of every file: ``file, num_words``."""
    return plan.approx_distinct_words_per_file(_tokens(spark, tables))


def approx_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 most frequent words with their counts, found with bounded memory per task."""
    return heavy_hitters(_tokens(spark, tables), "word", k=100)


def word_index_lines(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """Write the index as one text file sorted by word and return its lines: ``line``.

    ``output_path`` defaults to a new folder below the session's checkpoint folder; earlier
    output there is replaced. The returned rows are read back from the written file.
    """
    output_path = output_path or scratch_path(spark, "word-index")
    lines = plan.word_index_lines(top_file_per_word(spark, tables))
    write_sorted_single_file(lines, output_path, "word")
    return spark.read.text(output_path).select(F.col("value").alias("line"))


def word_index_range_files(
    spark: SparkSession, tables: str, output_path: str | None = None, num_files: int = 4
) -> DataFrame:
    """Write the index as ``num_files`` range-ordered sorted files; return ``line, part``.

    ``part`` is the 0-based position, in file-name order, of the file holding the line. It is
    read back from the written files, so it reflects what was written.
    """
    output_path = output_path or scratch_path(spark, "word-index-ranges")
    lines = plan.word_index_lines(top_file_per_word(spark, tables))
    write_range_files(lines, output_path, "word", num_files)
    return read_range_files(spark, output_path)


def read_range_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a range-file index with ``part``, the file's position in file-name order."""
    written = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("_f"))
    # One row per written file: the list is as long as the requested number of files.
    names = written.select("_f").distinct()
    positions = names.withColumn("part", F.row_number().over(Window.orderBy("_f")) - 1)
    return written.join(F.broadcast(positions), "_f").select("line", F.col("part").cast("bigint"))


def update_word_index(spark: SparkSession, store: str, batch_lines: DataFrame, batch_id: str) -> int:
    """Merge the word-file counts of newly arrived files into a stored index; refresh their top files.

    ``batch_lines`` holds ``file, line`` rows of the new files; old files are never reread. The
    store keeps ``counts`` (word, file, n) and ``top`` (word, file, n) as a snapshot followed by
    deltas: a batch appends only its own counts and the new top rows of the words it touches,
    and words are stored in buckets of which a batch reads those it touches. A touched word's new top file is
    among its touched files (with their updated totals) and its previous top, because counts
    only grow. A batch id already applied is skipped. Returns the store version holding the
    result; :func:`compact_word_index` folds the deltas into a new snapshot.
    """
    if store_ops.is_applied(spark, store, batch_id):
        return store_ops.current_version(spark, store)
    batch = store_ops.with_bucket(plan.word_file_counts(plan.corpus_tokens(batch_lines)), "word")
    batch = materialize(batch, "word-index-batch")
    counts = batch.drop(store_ops.BUCKET)
    version = store_ops.current_version(spark, store)
    if version is None:
        top = store_ops.with_bucket(plan.top_file_per_word(counts), "word")
        store_ops.commit(spark, store, {"counts": batch, "top": top}, batch_id, 0)
        return 0
    history = store_ops.of_buckets(store_ops.read_history(spark, store, "counts", version), batch).select("word", "file", "n")
    updated = (
        history.join(counts.select("word", "file"), ["word", "file"], "left_semi")
        .unionByName(counts)
        .groupBy("word", "file")
        .agg(F.sum("n").alias("n"))
    )
    previous_top = _latest_top(store_ops.of_buckets(store_ops.read_history(spark, store, "top", version), batch))
    previous_top = previous_top.join(counts.select("word").distinct(), "word", "left_semi")
    refreshed = store_ops.with_bucket(plan.top_file_per_word(updated.unionByName(previous_top)), "word")
    base = store_ops.base_version(spark, store, version)
    store_ops.commit(spark, store, {"counts": batch, "top": refreshed}, batch_id, version + 1, base=base)
    return version + 1


def _latest_top(top: DataFrame) -> DataFrame:
    latest = top.groupBy("word").agg(F.max_by(F.struct("file", "n"), "version").alias("_t"))
    return latest.select("word", F.col("_t.file").alias("file"), F.col("_t.n").alias("n"))


def read_word_index(spark: SparkSession, store: str) -> DataFrame:
    """The top file per word held by a stored index: ``word, file, n``."""
    return _latest_top(store_ops.read_history(spark, store, "top"))


def read_word_counts(spark: SparkSession, store: str) -> DataFrame:
    """The word-file counts held by a stored index: ``word, file, n``."""
    history = store_ops.read_history(spark, store, "counts")
    return history.groupBy("word", "file").agg(F.sum("n").alias("n"))


def compact_word_index(spark: SparkSession, store: str) -> int:
    """Fold the deltas of a stored index into a new snapshot version; returns that version."""
    version = store_ops.current_version(spark, store)
    if version is None or store_ops.base_version(spark, store, version) == version:
        return version
    datasets = {"counts": read_word_counts(spark, store), "top": read_word_index(spark, store)}
    datasets = {name: store_ops.with_bucket(table, "word") for name, table in datasets.items()}
    store_ops.commit(spark, store, datasets, f"compaction-of-{version}", version + 1)
    return version + 1


def run_word_index_job(spark: SparkSession, corpus_folder: str, output_path: str, num_files: int = 1) -> None:
    """The whole word job: scan a corpus folder, write the top-file-per-word index.

    With ``num_files=1`` the index is one text file sorted by word; with more, that many
    range-ordered files whose concatenation in name order is sorted. Earlier output at
    ``output_path`` is replaced.
    """
    top = plan.top_file_per_word(plan.word_file_counts(plan.corpus_tokens(scan_corpus(spark, corpus_folder))))
    write_word_index(top, output_path, num_files)


def _file_languages(spark: SparkSession, tables: str) -> DataFrame:
    return plan.file_languages(read_table(spark, tables, "corpus_files").select("path", "language"))


def word_index_by_language(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """For every language, the file in which each word occurs most; also written as one word index per language.

    The indexes go to folders ``language=CODE`` in ``output_path`` (by default a new folder below the session's
    checkpoint folder), in files that are in word order when read by name.
    """
    top = materialize(plan.top_file_per_language(word_file_counts(spark, tables), _file_languages(spark, tables)), "language-index")
    lines = plan.word_index_lines(top, "language")
    ordered = lines.repartitionByRange("language", "word").sortWithinPartitions("language", "word").select("language", "line")
    ordered.write.mode("overwrite").partitionBy("language").text(output_path or scratch_path(spark, "language-indexes"))
    return top


def corpus_file_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every corpus file as listed and as its words suggest: ``file, listed_language, predicted_language``."""
    return plan.predict_languages(materialize(word_file_counts(spark, tables), "word-file-counts"), _file_languages(spark, tables))


def corpus_phrase_search(spark: SparkSession, tables: str) -> DataFrame:
    """Episode titles as search phrases: the corpus files that hold each, how often, and how well they fit."""
    lines = read_table(spark, tables, "corpus_lines")
    files = plan.top_level_files(lines.select("path", F.struct("line_no", "line").alias("line"))).select("file", "line.*")
    return phrases.phrase_search(files, read_table(spark, tables, "show_episodes").select("title"))


def run_phrase_search_job(spark: SparkSession, corpus_folder: str, wanted: list[str], output_path: str) -> None:
    """Search the files directly inside a folder for phrases; writes ``phrase, file, occurrences, score`` as Parquet."""
    lines = scan_numbered_lines(spark, corpus_folder).withColumnRenamed("file_name", "file")
    found = phrases.phrase_search(lines, spark.createDataFrame([(phrase,) for phrase in wanted], "phrase string"))
    found.write.mode("overwrite").parquet(output_path)
