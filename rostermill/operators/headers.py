"""Header reconciliation for reports whose layout drifts from file to file.

Every file keeps its own header, so nothing here assumes one schema. The header row of each latest
copy is exploded into a small header table ``(folder, file_name, landed_at, position, raw, name)``;
names are cleaned and classified there, and each file's resolved columns are collected into one
*layout* row: an ordered array of ``struct(order, name, positions, grp, orig, role)``. Data lines are
joined to their layout by copy key and read with array expressions, so files with different layouts
share one plan and a file of any size is processed by many tasks.

Resolution, in order:

1. aliases: strip a byte-order mark and surrounding white space; rename known variants;
2. patterns: a header is a *level* or *number* column when it holds the whole word ``WK``/``WKS``
   and, for level, ``LEVEL`` or the word ``LV``, for number, ``NO`` or ``#``;
3. coalescing: all level columns become one ``Cur Wks. Level`` (the canonical column first, then
   by position), likewise ``Cur Wks. No.``; repeated subject columns become one ``Subject (M/E)``.
   A merged column sits where its canonical header was, or is appended when that was absent;
4. unnamed columns (missing header or an ``Unnamed:`` placeholder) are dropped;
5. positional fallback (raw sheets only): with no level column, the column at position 10 (after
   steps 3-4) becomes the level; then, with no number column, the one at 11 becomes the number.

A file with a header in both classes is *ambiguous* and rejected by the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.functions.months import report_month
from rostermill.functions.text import strip, strip_bom
from rostermill.operators.common import kept_with, materialize
from rostermill.sources.report_lines import COPY_KEY, FILE_KEY, header_lines

LEVEL = "Cur Wks. Level"
NUMBER = "Cur Wks. No."
SUBJECT = "Subject (M/E)"
FIRST_NAME = "First Name"
LAST_NAME = "Last Name"
EMAIL = "Email"
DOB = "DOB (MM/DD/YY)"
ADDRESS = "Address"
DOE = "DOE (Date of Enrollment MM/DD/YY)"
NOTES = "Notes"
NAME = "Name"

# Known variant spellings and their canonical header.
ALIASES = {"Subject1 (M/E)": SUBJECT}
# The enrolment-date header appears with a run of spaces after DOE.
DOE_PATTERN = r"^DOE\s*\(Date of Enrollment MM/DD/YY\)\z"

# Phone headers in priority order; a file uses the first one present.
PHONE_HEADERS = ["Tel:", "Tel", "Telephone", "Phone", "Phone Number"]

PROGRESS_REQUIRED = [FIRST_NAME, LAST_NAME, EMAIL, LEVEL, NUMBER]
STUDENT_REQUIRED = [FIRST_NAME, LAST_NAME, DOB, ADDRESS, EMAIL, DOE]

DEFAULT_FALLBACK = (10, 11)

_W = r"[\p{L}\p{N}_]"
WK_WORD = rf"(?<!{_W})WKS?(?!{_W})"
LV_WORD = rf"(?<!{_W})LV(?!{_W})"
SUBJECT_REPEAT = r"^Subject \(M/E\)\.[0-9]+\z"

_APPEND_ORDER = {"level": 100000, "number": 100001, "subject": 100002}


def clean_name(raw: Column) -> Column:
    """Header name: BOM and surrounding white space removed, aliases applied; blank is null."""
    s = strip_bom(raw)
    renamed = F.when(s.rlike(DOE_PATTERN), F.lit(DOE))
    for variant, canonical in ALIASES.items():
        renamed = renamed.when(s == variant, F.lit(canonical))
    s = renamed.otherwise(s)
    return F.when(s != "", s)


def is_level_name(name: Column) -> Column:
    u = F.upper(name)
    return F.coalesce(u.rlike(WK_WORD) & (u.contains("LEVEL") | u.rlike(LV_WORD)), F.lit(False))


def is_number_name(name: Column) -> Column:
    u = F.upper(name)
    return F.coalesce(u.rlike(WK_WORD) & (u.contains("NO") | u.contains("#")), F.lit(False))


def is_subject_name(name: Column) -> Column:
    return F.coalesce((name == SUBJECT) | name.rlike(SUBJECT_REPEAT), F.lit(False))


def header_cells(lines: DataFrame) -> DataFrame:
    """One row per header cell of each latest copy: position, raw text, cleaned name, classes."""
    hl = header_lines(lines)
    cells = hl.select(*COPY_KEY, "is_xlsx", F.posexplode_outer("header").alias("position", "raw"))
    cells = cells.where(F.col("position").isNotNull())
    name = clean_name(F.col("raw"))
    return cells.select(
        *COPY_KEY, "is_xlsx", F.col("position").cast("int").alias("position"), "raw",
        name.alias("name"), is_level_name(name).alias("is_level"),
        is_number_name(name).alias("is_number"), is_subject_name(name).alias("is_subject"))


def _is_unnamed(name: Column) -> Column:
    return name.isNull() | (name == "") | name.contains("Unnamed:")


def layouts(lines: DataFrame, fallback: tuple[int, int] | None = DEFAULT_FALLBACK,
            drop_unnamed: bool = True) -> DataFrame:
    """One row per latest copy: ``cols`` (resolved columns in order), ``ambiguous``, ``is_xlsx``.

    ``fallback`` positions apply to raw sheets only; ``None`` disables them.
    """
    hc = header_cells(lines)
    grp = (F.when(F.col("is_level"), F.lit("level")).when(F.col("is_number"), F.lit("number"))
           .when(F.col("is_subject"), F.lit("subject")))
    hc = hc.withColumn("grp", grp)
    canon = F.when(F.col("grp") == "level", F.lit(LEVEL)).when(F.col("grp") == "number", F.lit(NUMBER)) \
        .otherwise(F.lit(SUBJECT))
    # Level and number put the canonical header first; subject candidates go by position.
    first_key = F.when((F.col("grp") != "subject") & (F.col("name") == canon), 0).otherwise(1)
    merged = (hc.where(F.col("grp").isNotNull())
              .groupBy(*COPY_KEY, "is_xlsx", "grp")
              .agg(F.min(F.when(F.col("name") == canon, F.col("position"))).alias("canon_pos"),
                   F.array_sort(F.collect_list(F.struct(first_key.alias("k"), F.col("position").alias("p"))))
                   .alias("cands"),
                   F.min("position").alias("first_pos"),
                   F.max(F.col("is_level") & F.col("is_number")).alias("amb")))
    append_at = F.when(F.col("grp") == "level", F.lit(_APPEND_ORDER["level"])) \
        .when(F.col("grp") == "number", F.lit(_APPEND_ORDER["number"])).otherwise(F.lit(_APPEND_ORDER["subject"]))
    merged = merged.select(
        *COPY_KEY, "is_xlsx",
        F.coalesce("canon_pos", append_at).alias("order"),
        F.when(F.col("grp") == "level", F.lit(LEVEL)).when(F.col("grp") == "number", F.lit(NUMBER))
        .otherwise(F.lit(SUBJECT)).alias("name"),
        F.transform("cands", lambda c: c["p"]).alias("positions"),
        "grp",
        F.lit(None).cast("string").alias("orig"),
        "amb")
    single = hc.where(F.col("grp").isNull())
    if drop_unnamed:
        single = single.where(~_is_unnamed(F.col("name")))
    single = single.select(
        *COPY_KEY, "is_xlsx", F.col("position").alias("order"), "name",
        F.array(F.col("position")).alias("positions"), "grp", F.col("name").alias("orig"),
        F.lit(False).alias("amb"))
    cols = merged.unionByName(single)
    per_file = cols.groupBy(*COPY_KEY, "is_xlsx").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("order").cast("int").alias("order"), "name", "positions", "grp",
            F.coalesce("orig", "name").alias("orig"),
            F.lit(None).cast("string").alias("role")))).alias("cols"),
        F.max("amb").alias("ambiguous"))
    # Files whose header is entirely blank still have a (empty) layout.
    all_files = header_lines(lines).select(*COPY_KEY, "is_xlsx", "header")
    per_file = all_files.join(per_file, COPY_KEY + ["is_xlsx"], "left").select(
        *COPY_KEY, "is_xlsx", "header",
        F.coalesce("cols", F.array().cast(per_file.schema["cols"].dataType)).alias("cols"),
        F.coalesce("ambiguous", F.lit(False)).alias("ambiguous"))
    if fallback is not None:
        per_file = per_file.withColumn("cols", _apply_fallback(F.col("cols"), F.col("is_xlsx"), fallback))
    return per_file


# Columns whose positions every layout carries, so rows read them without searching the layout.
NAMED = [("subject_raw", SUBJECT), ("last_name", LAST_NAME), ("first_name", FIRST_NAME), ("dob_raw", DOB),
         ("address", ADDRESS), ("email", EMAIL), ("enrollment_date_raw", DOE), ("level", LEVEL),
         ("worksheet_no", NUMBER), ("notes", NOTES)]

def file_layouts(lines: DataFrame, fallback: tuple[int, int] | None = DEFAULT_FALLBACK,
                 drop_unnamed: bool = True) -> DataFrame:
    """``layouts`` plus per-file facts that rows would otherwise recompute one by one.

    Adds the positions of the known columns (``p_<name>``, ``p_tel``), the missing required columns
    of each job and the report month of the file name. The result has one row per report file, so
    it is written once to the checkpoint folder and shared by every branch of a plan. Its attribute
    ``widths`` holds the largest numbers of merged candidate columns and of resolved columns in any file.
    """
    def build() -> DataFrame:
        lay = layouts(lines, fallback, drop_unnamed)
        extra = [positions_of(name).alias(f"p_{alias}") for alias, name in NAMED]
        extra.append(phone_choice()["position"].cast("int").alias("p_tel"))
        extra.append(missing_columns(PROGRESS_REQUIRED).alias("missing_progress"))
        extra.append(missing_columns(STUDENT_REQUIRED).alias("missing_students"))
        extra.append(report_month(F.col("file_name")).alias("report_month"))
        lay = materialize(lay.select("*", *extra))
        sizes = lay.select(F.max(F.array_max(F.transform("cols", lambda c: F.size(c["positions"])))).alias("w"),
                           F.max(F.size("cols")).alias("n")).first()
        lay.widths = max(int(sizes["w"] or 1), 1), max(int(sizes["n"] or 0), 0)
        return lay

    return kept_with(lines, ("layouts", fallback, drop_unnamed), build)


def first_value(positions: Column, widest: int, cells="cells") -> Column:
    """First non-null cell among ``positions`` as a plain ``coalesce`` (whole-stage codegen friendly).

    ``widest`` is the largest number of candidates any file has, measured on the layout table.
    """
    cells = _c(cells)
    return F.coalesce(*[F.get(cells, F.get(positions, i)) for i in range(widest)])


def fixed_values(n_columns: int, widest: int, cols="cols", cells="cells") -> Column:
    """Merged value of every resolved column, in order, for layouts of at most ``n_columns`` columns.

    Plain ``coalesce(get(...))`` slots rather than a lambda per row, so it stays in generated code.
    """
    cols = _c(cols)
    slots = [first_value(F.get(cols, j)["positions"], widest, cells) for j in range(n_columns)]
    return F.slice(F.array(*slots), 1, F.size(cols)) if slots else F.array().cast("array<string>")


def _apply_fallback(cols: Column, raw_sheet: Column, fallback: tuple[int, int]) -> Column:
    level_at, number_at = fallback

    def rename_at(arr: Column, at: int, name: str, role: str, cond: Column) -> Column:
        renamed = F.transform(arr, lambda c, i: F.when(i == at, c.withField("name", F.lit(name))
                                                       .withField("role", F.lit(role))).otherwise(c))
        return F.when(cond, renamed).otherwise(arr)

    no_level = ~F.exists(cols, lambda c: c["name"] == LEVEL)
    step1 = rename_at(cols, level_at, LEVEL, "level", raw_sheet & no_level & (F.size(cols) > level_at))
    no_number = ~F.exists(step1, lambda c: c["name"] == NUMBER)
    return rename_at(step1, number_at, NUMBER, "number", raw_sheet & no_number & (F.size(step1) > number_at))


# ---- reading a data line through its layout ---------------------------------------------------

def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positions_of(name: str, cols="cols") -> Column:
    cols = _c(cols)
    return F.get(F.filter(cols, lambda c: c["name"] == name), 0)["positions"]


def _orig_is(header: str):
    return lambda c: c["orig"] == header


def phone_choice(cols="cols") -> Column:
    """Per file: struct(header, position) of the first phone header present, in priority order."""
    cols = _c(cols)
    expr = None
    for h in PHONE_HEADERS:
        hit = F.get(F.filter(cols, _orig_is(h)), 0)
        pick = F.struct(F.lit(h).alias("header"), F.get(hit["positions"], 0).alias("position"))
        expr = F.when(hit.isNotNull(), pick) if expr is None else expr.when(hit.isNotNull(), pick)
    return expr


def missing_columns(required: list[str], cols="cols") -> Column:
    cols = _c(cols)
    names = F.transform(cols, lambda c: c["name"])
    return F.array_sort(F.array_except(F.array(*[F.lit(r) for r in required]), names))


# ---- queries over the header table -------------------------------------------------------------

def header_aliases(lines: DataFrame) -> DataFrame:
    return header_cells(lines).select(*FILE_KEY, "position", "raw", "name")


def header_patterns(lines: DataFrame) -> DataFrame:
    return (header_cells(lines).where(F.col("name").isNotNull())
            .select(*FILE_KEY, "position", "name", F.col("is_level"), F.col("is_number").alias("is_number")))


def drop_unnamed_columns(lines: DataFrame) -> DataFrame:
    return (header_cells(lines).where(~_is_unnamed(F.col("name")))
            .select(*FILE_KEY, "position", "name"))


def positional_fallback(lines: DataFrame, fallback: tuple[int, int] = DEFAULT_FALLBACK) -> DataFrame:
    lay = file_layouts(lines, fallback).where(F.col("is_xlsx"))
    exploded = lay.select(*FILE_KEY, F.explode("cols").alias("c")).where(F.col("c.role").isNotNull())
    return exploded.select(*FILE_KEY, F.col("c.role").alias("role"),
                           F.get(F.col("c.positions"), 0).alias("position"),
                           F.col("c.orig").alias("header"))


def optional_columns(lines: DataFrame) -> DataFrame:
    lay = layouts(lines, fallback=None, drop_unnamed=False)
    choice = phone_choice()
    return lay.select(*FILE_KEY, choice["header"].alias("phone_header"),
                      choice["position"].cast("int").alias("phone_position"),
                      F.exists("cols", lambda c: c["orig"] == NOTES).alias("has_notes"))


def skip_incomplete_reports(lines: DataFrame, fallback: tuple[int, int] = DEFAULT_FALLBACK) -> DataFrame:
    """Reports lacking the columns the progress or student build needs, with the missing names."""
    lay = file_layouts(lines, fallback).where(~F.col("ambiguous"))
    jobs = F.array(
        F.struct(F.lit("progress").alias("job"), missing_columns(PROGRESS_REQUIRED).alias("missing")),
        F.struct(F.lit("students").alias("job"), missing_columns(STUDENT_REQUIRED).alias("missing")))
    out = lay.select(*FILE_KEY, F.inline(jobs))
    return out.where(F.size("missing") > 0).select(*FILE_KEY, "job", "missing")


def _find_position(raw: Column, target: str) -> Column:
    """Last position whose raw text equals ``target`` ignoring case, else the first that does so
    after stripping white space."""
    exact = F.array_max(F.transform(raw, lambda h, i: F.when(F.lower(h) == target.lower(), i)))
    loose = F.array_min(F.transform(raw, lambda h, i: F.when(F.lower(strip(h)) == target.lower(), i)))
    return F.coalesce(exact, loose).cast("int")


def find_columns_expr(header: Column) -> list[Column]:
    subject = F.array_min(F.transform(header, lambda h, i: F.when(F.lower(strip(h)).startswith("subject"), i)))
    return [
        _find_position(header, LEVEL).alias("level_position"),
        subject.cast("int").alias("subject_position"),
        _find_position(header, FIRST_NAME).alias("first_name_position"),
        _find_position(header, LAST_NAME).alias("last_name_position"),
        _find_position(header, NAME).alias("name_position"),
    ]


def find_columns(lines: DataFrame) -> DataFrame:
    hl = header_lines(lines)
    return hl.select(*FILE_KEY, *find_columns_expr(F.col("header")))
