"""From raw documents to tokens: filter, clean, deduplicate, decontaminate, encode.

Each stage is a function ``(spark, docs, root) -> DataFrame`` over what the stage before it kept.
``run`` writes every result as Parquet in the shared folder and reads it back for the next stage, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm import decontamination, line_dedup, quality_classifier, sentencepiece_backend, simhash
from mixlens.llm.common import stored
from mixlens.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones."""
    model = quality_classifier.fit(docs, read_table(spark, root, "labels"))
    rejected = quality_classifier.score_documents(docs, model).where("score < 0.5").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without later copies of repeated runs and sentence lines; those of which no word is left go."""
    cleaned = line_dedup.drop_repeated_lines(docs, long_words=line_dedup.SENTENCE_WORDS)
    left = cleaned.where((F.col("lines_removed") == 0) | F.col("text").rlike(line_dedup.WORD))
    changed = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed.cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: three-word shingles, at most three differing bits."""
    return simhash.drop_near_duplicates(docs, width=3, radius=3).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not hold a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, root, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the remaining documents."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_backend.encode_documents(docs, model_file)


STAGES = [
    ("quality", keep_quality),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
