"""From raw documents to packed training sequences, in stages that are each written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.llm import best_fit, decontamination, jaccard_groups, line_dedup, toxicity
from rostermill.llm.shared import new_folder
from rostermill.llm.tokens import vocabulary_file
from rostermill.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text a model of the labelled ones doesn't find toxic; null texts count as empty, and equal rows fare alike."""
    return toxicity.not_toxic(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; documents left empty by that go."""
    # The counts that line removal adds must not replace the table's own columns of these names.
    own = {c: f"{c} of the table" for c in docs.columns if c in ("n_lines", "n_dropped")}
    out = line_dedup.without_repeated_lines(docs.withColumnsRenamed(own))
    out = out.where((F.col("n_dropped") == 0) | (F.trim("text") != "")).drop("n_lines", "n_dropped")
    out = out.withColumnsRenamed({new: c for c, new in own.items()})
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    return jaccard_groups.one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null texts hold none, and all rows of a doc_id go when one does."""
    return decontamination.clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in sequences of 2048; null texts are empty, equal rows are each packed."""
    return best_fit.packed_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage reads what the one before wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = new_folder(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
