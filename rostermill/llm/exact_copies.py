"""Groups of identical texts, found by comparing recipes of chunks instead of whole texts.

Every text is cut at places that depend on the text near them, so copies have the same chunks. A chunk's
identifier is a pair of hashes. The distinct chunks travel once, to verify that no two of them share an
identifier; if two did, all would be named anew with another seed. From then on a text is the ordered list
of its chunks' identifiers, and only these lists are grouped. Built-in column functions do all of the work.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.llm.shared import NO_ID, saved, with_groups

# A chunk ends at the first end of a sentence or line behind 1000 characters, at most 7000 further on.
CHUNK = r"(?s).{1000}[^.!?\n]{0,7000}+.?|.+"


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined they give the text. An empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("b"))


def verified_seed(texts: DataFrame, identify=identifier) -> int:
    """The first seed under which all different chunks of the column ``text`` have different identifiers."""
    parts = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    for seed in count():
        named = parts.select(identify(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if named.groupBy("id").count().where("count > 1").isEmpty():
            return seed


def exact_copies(docs: DataFrame, identify=identifier) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256, n_chunks`` of every row of ``doc_id, text``.

    Texts are equal when identical; null counts as empty, and all empty texts are equal. Of equal texts the row with
    the largest doc_id stays, a null one counting as the smallest; of rows that repeat both, any one stays.
    Further columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    seed = verified_seed(texts, identify)
    recipe = F.transform(chunks(F.col("text")), lambda chunk: identify(chunk, seed))
    rows = saved(texts.select(
        "doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.monotonically_increasing_id().alias("row"),
        recipe.alias("recipe"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")), "chunk-recipes")
    groups = (rows.groupBy("recipe").agg(F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("keep"))
              .where("group_size > 1"))
    return with_groups(rows, groups, "recipe", "group_size").select(
        "doc_id", F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.nullif("keep.id", F.lit(NO_ID))).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256", F.size("recipe").alias("n_chunks"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns included, whose text stays: one for each different text.

    Rows that repeat doc_id and text are told apart by nothing, so one of them is chosen here.
    """
    digest, key = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256), F.coalesce("doc_id", F.lit(NO_ID))
    stay = exact_copies(docs).where("kept").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.col("text_sha256").alias("digest"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("id"), digest.alias("digest"))
    rows = saved(rows.join(stay, ["id", "digest"], "left_semi"), "different-texts")
    again = rows.groupBy("id", "digest").count().where("count > 1").drop("count")
    once = rows.join(again, ["id", "digest"]).groupBy("id", "digest").agg(F.any_value("row").alias("row"))
    return rows.join(again, ["id", "digest"], "left_anti").select("row.*").unionByName(once.select("row.*"))
