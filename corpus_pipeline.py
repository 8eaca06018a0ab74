"""From raw documents to token ids: the steps that turn a crawl into training data.

Each step takes (spark, docs, folder) and works on what the one before it kept. ``run`` writes the result of every step to the
shared checkpoint folder and reads it back for the next, so that a failure repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.config import materialize
from tally.llm import byte_pairs, decontamination, line_dedup, ngram_join, quality
from tally.llm.queries import KEEP_SCORE, quality_model
from tally.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    stats = quality.text_statistics(docs.select("doc_id", "text")).drop("text")
    model = quality_model(stats, read_table(spark, folder, "labels"))
    return quality.keep_good(docs, model, KEEP_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that repeat an earlier one, and documents that held no other words."""
    cleaned = line_dedup.drop_repeated_lines(docs).filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = ngram_join.similar_documents(docs)
    return docs.join(materialize(groups.filter("component_id <> doc_id").select("doc_id"), "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, whole or edited."""
    found = decontamination.find_items(docs, read_table(spark, folder, "benchmark"))
    return docs.join(materialize(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them: ``doc_id, n_tokens, ids``."""
    return byte_pairs.encode_texts(docs, byte_pairs.read_ranks(), verify=True)


STAGES = [
    ("quality", keep_good_texts),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_items", drop_contaminated),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
