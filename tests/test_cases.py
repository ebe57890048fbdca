"""Hand-made cases for the rules that the shipped tables exercise rarely or not at all.

All names, addresses and e-mail addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rostermill.functions import months
from rostermill.functions.dates import date_status, parse_date
from rostermill.operators import headers, households, loading, progress, reports, students
from rostermill.operators.ladder import LadderConflict, lookup_table

LINE_SCHEMA = "folder string, file_name string, line_no int, cells array<string>, landed_at timestamp"
T0 = dt.datetime(2025, 2, 10, 9, 0, 0)
HEADER = ["No.", "Subject (M/E)", "Last Name", "First Name", "School Grade", "DOB (MM/DD/YY)", "Address",
          "Tel:", "Email", "DOE (Date of Enrollment MM/DD/YY)", "Cur Wks. Level", "Cur Wks. No.", "Notes",
          "Code", "Mth Absent"]


def row(n, subject, last, first, email, level, number, notes=None):
    return [str(n), subject, last, first, "5", "1/2/15", "1 Elm St", "5551234567", email, "3/4/24", level,
            number, notes, "C", None]


def report(spark, folder, name, header, data, preamble=True, landed=T0):
    lines = []
    if preamble:
        lines += [(folder, name, i, ["Made-up preamble"], landed) for i in range(4)]
        start = 4
    else:
        start = 0
    lines.append((folder, name, start, header, landed))
    for i, cells in enumerate(data, start=start + 1):
        lines.append((folder, name, i, cells, landed))
    return lines


@pytest.fixture
def ladder(spark):
    return spark.createDataFrame([("EL1", "1"), ("EL2", "2"), ("ML1", "1"), ("ML2", "2.0"), ("ml3", " 3 ")],
                                 "level string, lvs_value string")


@pytest.fixture
def centers(spark):
    return spark.createDataFrame([("A Folder", "Alpha", "North", dt.date(2020, 1, 1), "open")],
                                 "folder string, center string, region string, opened_on date, status string")


# ---- header rules --------------------------------------------------------------------------------

def test_header_patterns(spark):
    names = ["Cur Wks. Level", "Wks Notes", "Wks Level No.", "Level", "LV WK", "Cur Wks. Level OCT", "Wks #",
             "Weeks Level"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: (r["l"], r["n"]) for r in df.select(
        "name", headers.is_level_name(F.col("name")).alias("l"), headers.is_number_name(F.col("name")).alias("n"))
        .collect()}
    assert got["Cur Wks. Level"] == (True, False)
    assert got["Wks Notes"] == (False, True)       # NO inside NOTES counts
    assert got["Wks Level No."] == (True, True)    # both classes: the file is rejected
    assert got["Level"] == (False, False)          # no WK word
    assert got["LV WK"] == (True, False)
    assert got["Cur Wks. Level OCT"] == (True, False)
    assert got["Wks #"] == (False, True)
    assert got["Weeks Level"] == (False, False)    # WEEKS is not the word WK or WKS


def test_layout_merges_and_falls_back(spark, centers, ladder):
    merged_header = HEADER[:10] + ["Wks Level (new)", "Cur Wks. Level", "Wks #", "Notes", None, "Unnamed: 16"]
    data = [row(1, "E", "Doe", "Jan", "j@x.test", None, "7")[:10] + ["EL1", None, "7", None, None, None]]
    data[0][10], data[0][11] = "EL2", None          # the second level column only
    lines = report(spark, "A Folder", "LRN A JAN 021525.xlsx", merged_header, data)
    # A sheet with an unrecognisable level header takes the column at position 10 instead.
    fb_header = HEADER[:10] + ["Level", "Cur Wks. No.", "Notes", "Code", "Mth Absent"]
    lines += report(spark, "A Folder", "LRN A FEB 031525.xlsx", fb_header, [row(1, "M", "Roe", "Max", "m@x.test",
                                                                               "ML1", "12")])
    df = spark.createDataFrame(lines, LINE_SCHEMA)
    u = {r["file_name"]: r for r in reports.union_reports(df).collect()}
    assert u["LRN A JAN 021525.xlsx"]["level"] == "EL2"      # canonical column null -> next candidate
    assert u["LRN A FEB 031525.xlsx"]["level"] == "ML1"      # positional fallback
    fb = reports.H.positional_fallback(df).collect()
    assert [(r["file_name"], r["role"], r["position"], r["header"]) for r in fb] == [
        ("LRN A FEB 031525.xlsx", "level", 10, "Level")]


def test_truncate_keeps_exactly_n_nulls_and_cuts_after(spark):
    header = [f"H{i}" for i in range(12)]
    full = [f"v{i}" for i in range(12)]
    ten_nulls = ["a", "b"] + [None] * 10
    eleven_nulls = ["a"] + [None] * 11
    data = [full, ten_nulls, full, eleven_nulls, full]
    df = spark.createDataFrame(report(spark, "A Folder", "LRN A MAR 041525.xlsx", header, data), LINE_SCHEMA)
    kept = sorted(r["row_no"] for r in reports.truncate_at_sparse_row(df).collect())
    assert kept == [1, 2, 3]


def test_latest_copy_replaces_earlier(spark, centers, ladder):
    old = report(spark, "A Folder", "LRN A APR 051525.xlsx", HEADER, [row(1, "E", "Old", "One", "o@x.test", "EL1", "1")])
    new = report(spark, "A Folder", "LRN A APR 051525.xlsx", HEADER, [row(1, "E", "New", "One", "n@x.test", "EL2", "2")],
                 landed=T0 + dt.timedelta(days=30))
    df = spark.createDataFrame(old + new, LINE_SCHEMA)
    got = progress.build_progress(df, centers, ladder).collect()
    assert [(r["full_name"], r["lvs"], r["progress_date"], r["center"]) for r in got] == [
        ("New, One", 2, dt.date(2025, 4, 1), "Alpha")]


# ---- scalar rules --------------------------------------------------------------------------------

def test_report_month_rules(spark):
    names = ["LRN A SEPT 101425.xlsx", "LRN A DEC-2024 011625.xlsx", "Report A DEC 011625.csv",
             "LRN FIVE SEP.xlsx", "Report LRN 051221.csv", "LRN A JUNE LATE 071325 REV.xlsx", "LRN A july 081525.csv"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = {r["file_name"]: r["m"] for r in df.select("file_name", months.report_month("file_name").alias("m")).collect()}
    assert got["LRN A SEPT 101425.xlsx"] == dt.date(2025, 9, 1)
    assert got["LRN A DEC-2024 011625.xlsx"] == dt.date(2024, 12, 1)   # raw December: year moves back
    assert got["Report A DEC 011625.csv"] == dt.date(2025, 12, 1)      # cleaned CSV is already shifted
    assert got["LRN FIVE SEP.xlsx"] is None                            # no stamp
    assert got["Report LRN 051221.csv"] is None                        # no month
    assert got["LRN A JUNE LATE 071325 REV.xlsx"] is None              # ends in a word
    assert got["LRN A july 081525.csv"] == dt.date(2025, 7, 1)


@pytest.mark.parametrize("text,status,value", [
    ("3/4/69", "parsed", dt.date(2069, 3, 4)),
    ("3/4/70", "parsed", dt.date(1970, 3, 4)),
    ("2/30/15", "impossible", None),
    ("1/2/2020 0:00", "unrecognised", None),
    ("1/2/2020 ", "unrecognised", None),
    ("2020-01-05 00:00:00", "parsed", dt.date(2020, 1, 5)),
    ("2020-01-05\n", "unrecognised", None),
    ("08.13.2012", "unrecognised", None),
    ("43831", "unrecognised", None),
    ("   ", "blank", None),
    (None, "blank", None),
])
def test_parse_dates(spark, text, status, value):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(date_status("t").alias("s"), parse_date("t").alias("d")).first()
    assert (r["s"], r["d"]) == (status, value)


def test_strip_handles_unicode_space(spark):
    from rostermill.functions.text import strip
    df = spark.createDataFrame([(" \tAnn Lee　\n",)], "t string")
    assert df.select(strip("t").alias("s")).first()["s"] == "Ann Lee"


def test_ladder_conflict_fails(spark):
    bad = spark.createDataFrame([("EL1", "1"), (" el1", "2")], "level string, lvs_value string")
    with pytest.raises(LadderConflict):
        lookup_table(bad)
    same = spark.createDataFrame([("EL1", "1"), (" el1", "1.0")], "level string, lvs_value string")
    assert lookup_table(same).count() == 1


# ---- corrections ---------------------------------------------------------------------------------

CORR_SCHEMA = ("seq bigint, folder string, subject string, name string, month string, current string, "
               "change_to string, file_name string, active_changes string")


# ---- loads, households, misspellings -------------------------------------------------------------

BATCH_SCHEMA = ("batch_file string, row_no bigint, first_name string, last_name string, full_name string, "
                "dob string, address string, tel string, source string, email string, doe string, center string")
STORE_SCHEMA = ("student_id string, first_name string, last_name string, full_name string, dob_raw string, dob date, "
                "address string, tel string, source string, email string, enrollment_date_raw string, "
                "enrollment_date date, center string")


def test_student_load_is_idempotent_and_null_safe(spark):
    batch = spark.createDataFrame([
        ("b", 1, "Ann", "Lee", "Lee, Ann", "1/2/15", "1 St", "555", "f.csv", "a@x.test", "3/4/24", "C"),
        ("b", 2, "Ann", "Lee", "Lee, Ann", "9/9/15", "2 St", "555", "f.csv", "a@x.test", "3/4/24", "C"),
        ("b", 3, "Bo", "Ng", "Ng, Bo", None, None, None, "f.csv", None, None, "C"),
        ("b", 4, "Cy", "Ko", "Ko, Cy", None, None, None, "f.csv", "C@X.test", None, "C"),
    ], BATCH_SCHEMA)
    store = spark.createDataFrame([("1", "Bo", "Ng", "Ng, Bo", None, None, None, None, None, None, None, None, "C"),
                                   ("2", "Cy", "Ko", "Ko, Cy", None, None, None, None, None, "c@x.test", None, None, "C")],
                                  STORE_SCHEMA)
    once = loading.load_students(batch, store)
    assert once.count() == 4                                # Ann inserted once; Bo (null e-mail) stored; Cy case differs
    inserted = once.where(~F.col("student_id").isin("1", "2")).collect()
    assert sorted(r["full_name"] for r in inserted) == ["Ko, Cy", "Lee, Ann"]
    ann = [r for r in inserted if r["full_name"] == "Lee, Ann"][0]
    assert ann["address"] == "1 St" and ann["dob"] == dt.date(2015, 1, 2)
    twice = loading.load_students(batch, once)
    assert twice.count() == once.count()
    assert sorted(r["student_id"] for r in twice.collect()) == sorted(r["student_id"] for r in once.collect())


def test_households_are_transitive(spark):
    store = spark.createDataFrame([
        ("s1", "A", "B", "B, A", None, None, None, "555-100-2000", None, "one@x.test", None, None, "C"),
        ("s2", "C", "D", "D, C", None, None, None, "(555) 100 2000", None, " Two@x.test", None, None, "C"),
        ("s3", "E", "F", "F, E", None, None, None, "123", None, "TWO@x.test ", None, None, "C"),
        ("s4", "G", "H", "H, G", None, None, None, None, None, "", None, None, "C"),
    ], STORE_SCHEMA)
    got = {r["student_id"]: (r["household"], r["size"]) for r in households.household_groups(store).collect()}
    assert got == {"s1": ("s1", 3), "s2": ("s1", 3), "s3": ("s1", 3), "s4": ("s4", 1)}


def test_name_fix_candidates(spark):
    rows = [("Lee, Ann", "A@x.test"), ("Lee, Anne", "a@x.test"), ("Lea, Anne", "a@x.test"),
            ("Lei, Annette", "a@x.test"), ("Lee, Ann", "a@x.test"), ("Kim, Bo", "b@x.test"), ("Kim, Bob", None)]
    df = spark.createDataFrame([(n, e, "C") for n, e in rows], "full_name string, email string, center string")
    got = {(r["name_a"], r["name_b"]): (r["distance"], r["rows_a"], r["rows_b"])
           for r in households.name_fix_candidates(df).collect()}
    assert got == {("Lee, Ann", "Lee, Anne"): (1, 2, 1), ("Lea, Anne", "Lee, Anne"): (1, 1, 1),
                   ("Lea, Anne", "Lee, Ann"): (2, 1, 2)}


def test_sorted_outputs_is_a_total_order(spark, root):
    from rostermill.plans import queries as Q
    df = Q.sorted_outputs(spark, f"{root}/sf0.001")
    ords = [r["ord"] for r in df.select("ord").collect()]
    assert sorted(ords) == list(range(1, len(ords) + 1))
    rows = df.orderBy("ord").collect()
    key = [(r["center"], r["first_name"] or "", r["last_name"] or "", r["sheet_subject"] or "", r["progress_date"])
           for r in rows]
    assert all(a <= b for a, b in zip(key, key[1:]))


def test_build_students_first_known_values(spark, centers):
    h = HEADER
    jan = report(spark, "A Folder", "LRN A JAN 021525.xlsx", h, [
        [None, "E", " Lee ", "Ann", "5", None, "1 St", None, "ANN@x.test", None, "EL1", "1", None, "C", None]])
    feb = report(spark, "A Folder", "LRN A FEB 031525.xlsx", h, [
        [None, "E", "Lee", "Ann\t", "5", "1/2/15", "2 St", "555", "ann@x.test", "3/4/24", "EL1", "2", None, "C", None]])
    df = spark.createDataFrame(jan + feb, LINE_SCHEMA)
    got = students.build_students(df, centers).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["email"], r["full_name"], r["address"], r["dob_raw"], r["tel"], r["source"]) == (
        "ann@x.test", "Lee, Ann", "1 St", "1/2/15", "555", "LRN A JAN 021525.xlsx")


def test_split_lag_spreads_a_hot_series(spark):
    from pyspark.sql.window import Window

    from rostermill.operators.common import split_lag
    # One made-up series holds 6,000 of 6,400 rows; the others are small.
    hot = spark.range(6000).select(F.lit("Hot, Name").alias("full_name"), F.lit("Math").alias("subject"),
                                   F.lit("C").alias("center"), F.concat(F.lit("e"), (F.col("id") % 300).cast("string"))
                                   .alias("email"), F.expr("date_add(DATE'2020-01-01', CAST(id / 300 AS INT) * 31)")
                                   .alias("progress_date"), (F.col("id") % 17).alias("lvs"))
    cold = spark.range(400).select(F.concat(F.lit("N"), (F.col("id") % 40).cast("string")).alias("full_name"),
                                   F.lit("Math").alias("subject"), F.lit("C").alias("center"),
                                   F.when(F.col("id") % 7 == 0, None).otherwise(F.lit("x@y.test")).alias("email"),
                                   F.expr("date_add(DATE'2020-01-01', CAST(id AS INT))").alias("progress_date"),
                                   (F.col("id") % 5).alias("lvs"))
    df = hot.unionByName(cold)
    keys = ["full_name", "subject", "center"]
    order = [F.col("progress_date").asc(), F.col("email").asc_nulls_first()]
    got = split_lag(df, keys, order, F.col("lvs"), "prev")
    want = df.withColumn("prev", F.lag("lvs").over(Window.partitionBy(*keys).orderBy(*order)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    spread = (df.repartitionByRange(8, *[F.col(k) for k in keys], *order)
              .where(F.col("full_name") == "Hot, Name").select(F.spark_partition_id()).distinct().count())
    assert spread > 1
