"""The corpus operators applied to whole tables: one function ``(spark, root) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm import (byte_pairs, decontamination, filter_audit, line_dedup, quality_classifier, quality_rules,
                         repeated_spans, sentencepiece_backend, sharding, simhash, token_alignment)
from mixlens.llm.common import stored
from mixlens.sources.tables import read_table


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes; equal texts share a shard."""
    shards = sharding.balanced_shards(read_table(spark, root, "documents"), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold most of a benchmark item, in whatever order."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), width=3, radius=3)


def document_tokens(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document; the model file defaults to the one in ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_backend.encode_documents(read_table(spark, root, "documents"), model_file)


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without later copies of line runs and sentence lines that the corpus repeats."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"), long_words=line_dedup.SENTENCE_WORDS)
    return cleaned.select("doc_id", "lines_removed", "text")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from a model fitted without the held-out third of the ids."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = quality_classifier.fit(docs, labels.where(~held_out))
    return quality_classifier.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_first_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the line-first cleaning rules for every document."""
    return quality_rules.clean_lines(read_table(spark, root, "documents"), with_text=False)


def repeated_span_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 400-byte strings that the corpus repeats."""
    return repeated_spans.drop_repeated_spans(read_table(spark, root, "documents"), length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))  # a cut may leave half a character


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove, repeat and alone would catch, in every order and for each language."""
    failed = filter_audit.failed_filters(read_table(spark, root, "documents"))
    return filter_audit.interaction_report(failed, read_table(spark, root, "labels"))


def document_byte_tokens(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes they decode to.

    The rank file defaults to the English one in ``TOKENIZER_DIR``.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_documents(read_table(spark, root, "documents"), rank_file)
    return byte_pairs.decode_documents(encoded, rank_file).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece model overlap in every document.

    The model files lie in ``folder``, or else in ``TOKENIZER_DIR``.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = stored(token_alignment.align_documents(read_table(spark, root, "documents"), *files), "aligned")
    return token_alignment.score_links(aligned, token_alignment.pair_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
