"""Households and likely misspellings among students.

Households are the connected groups of students linked by a shared e-mail or phone. They are found
by min-label propagation over the bipartite student-key graph: each round is two grouped
aggregations and two joins, so a key shared by a huge number of students is combined partially on
the map side. Lineage is cut by a reliable checkpoint every round, in the folder the session names
in ``spark.checkpoint.dir``.

Misspelling candidates need pairs of names within edit distance 2. Two strings within distance k
share a string reachable from each by at most k deletions, so every name emits its deletion
neighbourhood and candidates meet in an equi-join; only those pairs are verified with
``levenshtein``. No group is ever expanded into all of its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.functions.text import digits_only, strip
from rostermill.operators.common import materialize

MIN_PHONE_DIGITS = 7


def link_keys(students: DataFrame) -> DataFrame:
    """(student_id, key) edges: normalised e-mail and phone digits (7 or more)."""
    email = F.lower(strip("email"))
    tel = digits_only(F.col("tel"))
    keys = F.array(F.when(email != "", F.concat(F.lit("e:"), email)),
                   F.when(F.length(tel) >= MIN_PHONE_DIGITS, F.concat(F.lit("t:"), tel)))
    return (students.select("student_id", F.explode(keys).alias("key"))
            .where(F.col("key").isNotNull()).distinct())


def connected_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(student_id, label): the smallest student_id reachable through shared keys.

    After each round a label also moves on to its own label, so the rounds grow with the logarithm of the
    longest chain. The search ends when no label moves.
    """
    labels = nodes.select("student_id", F.col("student_id").alias("label"))
    edges = materialize(edges)
    while True:
        key_label = (edges.join(labels, "student_id")
                     .groupBy("key").agg(F.min("label").alias("key_label")))
        offered = (edges.join(key_label, "key")
                   .groupBy("student_id").agg(F.min("key_label").alias("offer")))
        new = (labels.join(offered, "student_id", "left")
               .select("student_id", F.least("label", F.coalesce("offer", "label")).alias("label"),
                       (F.coalesce("offer", "label") < F.col("label")).alias("moved")))
        new = materialize(new)
        if new.where("moved").isEmpty():
            return new.drop("moved")
        further = new.select(F.col("student_id").alias("label"), F.col("label").alias("further"))
        labels = new.join(further, "label", "left").select("student_id", F.least("label", "further").alias("label"))


def household_groups(students: DataFrame) -> DataFrame:
    nodes = students.select("student_id").distinct()
    labels = connected_labels(link_keys(students), nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("student_id", F.col("label").alias("household"), "size")


# ---- misspelling candidates --------------------------------------------------------------------

def _deletions(v: F.Column) -> F.Column:
    """Every string obtained from ``v`` by deleting one character (the empty string maps to itself)."""
    n = F.greatest(F.length(v), F.lit(1))
    return F.transform(F.sequence(F.lit(1), n),
                       lambda i: F.concat(v.substr(F.lit(1), i - 1), F.substr(v, i + 1)))


def deletion_neighbourhood(col: str) -> F.Column:
    """The string and every string reachable from it by one or two character deletions."""
    one = _deletions(F.col(col))
    two = F.flatten(F.transform(one, _deletions))
    return F.array_distinct(F.concat(F.array(F.col(col)), one, two))


def name_fix_candidates(progress: DataFrame) -> DataFrame:
    rows = progress.where(F.col("email").isNotNull()).select(
        "center", F.lower("email").alias("email"), "full_name")
    counts = rows.groupBy("center", "email", "full_name").agg(F.count(F.lit(1)).alias("rows"))
    # Only a centre and e-mail with two or more names can hold a pair; the rest never expand.
    shared = (counts.groupBy("center", "email").agg(F.count(F.lit(1)).alias("names"))
              .where(F.col("names") > 1).select("center", "email"))
    names = counts.join(shared, ["center", "email"], "left_semi").withColumn("lname", F.lower("full_name"))
    hoods = names.select("center", "email", "full_name", "lname",
                         F.explode(deletion_neighbourhood("lname")).alias("variant"))
    a = hoods.select(*[F.col(c).alias(f"a_{c}") for c in ["center", "email", "full_name", "lname", "variant"]])
    b = hoods.select(*[F.col(c).alias(f"b_{c}") for c in ["center", "email", "full_name", "lname", "variant"]])
    cond = ((F.col("a_center") == F.col("b_center")) & (F.col("a_email") == F.col("b_email"))
            & (F.col("a_variant") == F.col("b_variant")) & (F.col("a_full_name") < F.col("b_full_name")))
    pairs = a.join(b, cond).select(
        F.col("a_center").alias("center"), F.col("a_email").alias("email"),
        F.col("a_full_name").alias("name_a"), F.col("b_full_name").alias("name_b"),
        F.col("a_lname").alias("la"), F.col("b_lname").alias("lb")).distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("la", "lb").cast("int"))
    pairs = pairs.where(F.col("distance").between(1, 2))
    ca = counts.select("center", "email", F.col("full_name").alias("name_a"), F.col("rows").alias("rows_a"))
    cb = counts.select("center", "email", F.col("full_name").alias("name_b"), F.col("rows").alias("rows_b"))
    return (pairs.join(ca, ["center", "email", "name_a"]).join(cb, ["center", "email", "name_b"])
            .select("center", "email", "name_a", "name_b", "distance", "rows_a", "rows_b"))


# ---- one row per child --------------------------------------------------------------------------

def merge_students(profiles: DataFrame) -> DataFrame:
    """One row per child, from student profiles that reports spell differently.

    ``profiles`` come from ``build_students(..., with_order=True)``. Two profiles are one child if they share an e-mail and
    either a full name in any letter case, or a raw date of birth and names at most two edits apart; this holds
    through others too. The profile with the most report lines gives the names, and each attribute is the first known one
    in that order. A profile without e-mail or full name stays alone. ``spellings`` lists the names that were joined.
    """
    rows = materialize(profiles.withColumn("name", F.lower("full_name")).withColumn(
        "person", F.when(F.col("email").isNotNull() & F.col("name").isNotNull(), F.to_json(F.struct("email", "name")))))
    # Names of one e-mail and date of birth meet in what two deletions leave of both.
    born = rows.where("person is not null and dob_raw is not null").select("email", "dob_raw", "name", "person").distinct()
    several = born.groupBy("email", "dob_raw").agg(F.count("*").alias("names")).where("names > 1").drop("names")
    spelt = born.join(several, ["email", "dob_raw"], "left_semi").withColumn("variant", F.explode(deletion_neighbourhood("name")))
    other = spelt.select("email", "dob_raw", "variant", F.col("name").alias("other_name"), F.col("person").alias("other"))
    alike = (spelt.join(other, ["email", "dob_raw", "variant"]).where("name < other_name").select("name", "other_name", "person", "other").distinct()
             .where(F.levenshtein("name", "other_name") <= 2))
    edges = alike.select(F.inline(F.array(F.struct(F.col("person").alias("student_id"), F.col("person").alias("key")),
                                          F.struct(F.col("other").alias("student_id"), F.col("person").alias("key"))))).distinct()
    edges = materialize(edges)
    labels = connected_labels(edges, edges.select("student_id").distinct()).withColumnRenamed("student_id", "person")
    alone = F.to_json(F.struct("email", "first_name", "last_name"))
    rows = rows.join(labels, "person", "left").withColumn("child", F.coalesce("label", "person", alone))
    order = F.struct(-F.col("lines"), "last_name", "first_name")
    known = [F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in ["dob_raw", "address", "tel", "source", "enrollment_date_raw", "center"]]
    merged = rows.groupBy("child", F.col("person").isNull()).agg(
        F.min_by(F.struct("email", "first_name", "last_name", "full_name"), order).alias("first"), *known,
        F.sort_array(F.collect_set("full_name")).alias("spellings"), F.sum("lines").alias("lines"))
    return merged.select("first.*", "dob_raw", "address", "tel", "source", "enrollment_date_raw", "center", "spellings", "lines")
