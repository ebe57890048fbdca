"""Jobs over the training-data tables of a folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.llm import best_fit, decontamination, embedding_tiles, exact_copies, filter_audit, jaccard_groups, line_dedup, pseudo_likelihood, sentence_spans, token_store, toxicity
from rostermill.llm.shared import held_out, new_folder
from rostermill.llm.tokens import vocabulary_file
from rostermill.sources.tables import read_table


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to word-aligned files and describe them as read back."""
    return token_store.encoded_documents(read_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json"),
                                         new_folder(spark, "token-files"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into as few sequences of 2048 tokens as best fit finds."""
    return best_fit.packed_documents(read_table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that at least three documents share, but for the largest doc_id; digests of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, edits of up to 8 % included, with the place of each match."""
    return decontamination.matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return toxicity.scored(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by at least 75 %."""
    return jaccard_groups.grouped(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of several sentences from every document but the first that holds them."""
    return sentence_spans.without_repeated_passages(read_table(spark, data_dir, "documents"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of one label with a cosine of at least 0.93 and keep the first of each group."""
    return embedding_tiles.near_duplicates(read_table(spark, data_dir, "embeddings"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a masked model trained on all of them."""
    return pseudo_likelihood.scored_by_own_model(read_table(spark, data_dir, "documents"))


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical texts and keep the one with the largest doc_id."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of application."""
    counts = filter_audit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return counts.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                         F.col("lost_good").alias("good_lost"), F.col("lost_toxic").alias("toxic_lost"), "shapley")
