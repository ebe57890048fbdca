"""Removal of lines that many documents share, in built-in column functions only.

Hashes of lines are range-partitioned and sorted by document and position, which yields the first
occurrence of a line in each document. Per line, counts of documents and the largest id follow from
partial sums, so a line that a third of all documents hold isn't gathered anywhere. The result of the
search is a bitmap of dropped lines for each document; words of it without a dropped line are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rostermill.llm.shared import int_setting, keyed_documents, saved

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case, other letters as they are."""
    bare = F.btrim(line, F.lit(SPACE))
    # lower() is much faster than translate(), and equal on pure ASCII.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def dropped_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Bitmaps of the lines to drop: ``id, text_key, n_dropped, words`` of each document that has some.

    A line is dropped when its key has at least ``min_chars`` characters and is in at least ``min_docs``
    documents, except in the document with the largest id. ``words`` maps k to the bits of lines
    64 k to 64 k + 63, counted from the lowest. Rows with the same doc_id count as one document, and
    a null id as the smallest. Null and empty texts have one empty line, which stays.
    """
    spark = docs.sparkSession
    key = F.col("key")
    lines = (keyed_documents(docs).select("id", "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .select("id", "text_key", "line_no", line_key(F.col("line")).alias("key"))
             .where(F.char_length(key) >= min_chars)
             .select("id", "text_key", "line_no", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))
    parts = int_setting(spark, "spark.sql.shuffle.partitions")
    in_document = Window.partitionBy("h1", "h2", "id").orderBy("text_key", "line_no")
    lines = saved(lines.repartitionByRange(parts, "h1", "h2", "id").withColumn("nth", F.row_number().over(in_document))
                  .withColumn("first", F.col("nth") == 1).drop("nth"), "line-hashes")
    shared = (lines.groupBy("h1", "h2").agg(F.count_if("first").alias("n_docs"), F.max("id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    words = (lines.join(shared, ["h1", "h2"]).where(F.col("id") < F.col("keeper"))
             .groupBy("id", "text_key", F.floor(F.col("line_no") / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, line_no % 64)")).alias("bits")))
    return words.groupBy("id", "text_key").agg(
        F.sum(F.bit_count("bits")).cast("long").alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The documents with ``text`` reduced to the lines that stay, and ``n_lines`` and ``n_dropped``.

    Other columns pass through; the two counts replace columns of the same name. A null text becomes empty.
    """
    bitmaps = dropped_lines(docs, min_chars, min_docs)
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), text.alias("text"))
    rows = rows.select("*", F.coalesce(F.col("row.doc_id"), F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("text_key"))
    lines = F.split("text", "\n")
    dense = F.transform(F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / 64).cast("int")),
                        lambda k: F.coalesce(F.col("words")[k], F.lit(0).cast("long")))
    joined = (rows.join(bitmaps, ["id", "text_key"], "left")
              .withColumn("dense", F.when(F.col("words").isNotNull(), dense)))
    kept = F.expr(r"array_join(filter(split(text, '\n'), (x, i) -> getbit(dense[int(i / 64)], i % 64) = 0), '\n')")
    out = joined.select("row.*", F.when(F.col("dense").isNull(), F.col("text")).otherwise(kept).alias("text"),
                        F.size(lines).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
    return out.select(*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns])
