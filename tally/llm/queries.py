"""The operators applied to the tables of a folder: each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.config import materialize, scratch_path
from tally.llm import byte_pairs, decontamination, language, lexical_search, line_dedup, ngram_join, personal_data, quality, quality_rules, source_divergence, token_files
from tally.sources.tables import read_table

KEEP_SCORE = 0.3


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the rows, chosen by their key, from which no model learns."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of the token ids and decoded bytes."""
    ranks = byte_pairs.read_ranks()
    decoded = byte_pairs.decode_texts(byte_pairs.encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.filter(~held_out()))
    return language.predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_model(stats: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Learn from the text statistics of labelled documents that are not held out."""
    known = labels.select("doc_id", "quality").filter(~held_out() & F.col("quality").isNotNull()).dropDuplicates(["doc_id"])
    return quality.fit(materialize(stats.join(known, "doc_id").select("stats", "quality"), "labelled-statistics"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``, the last saying whether it is good enough."""
    stats = materialize(quality.text_statistics(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text"), "text-statistics")
    scores = quality.score(stats, quality_model(stats, read_table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, whole or edited: ``doc_id, item_id, score, first_word, last_word``."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and verdicts of the quality rules for every document."""
    judged = quality_rules.apply_rules(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one: ``doc_id, text, n_lines, n_dropped``."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed patterns' spans, and all spans as text."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    counts = (personal_data.count_kind(F.col("fixed"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS[:4])
    fixed, spans = personal_data.describe(F.col("fixed")), personal_data.describe(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(fixed, 256).alias("base_sha256"), spans.alias("spans"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as compressed files and read them back: each document's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, token_files.read_tokenizer(), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best: ``item_id, rank, doc_id, score``."""
    return lexical_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from those of the other sources and of its language."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))
