"""CSV report files and load files, read and written by Spark.

Reports have a different header in each file, so a multi-file read with ``header=True`` would apply
one file's names to the others. Instead every file is read without a header into a wide string
schema; each record is numbered within its file (``multiLine`` files are never split, so
``monotonically_increasing_id`` is consecutive inside a file and a grouped ``min`` gives the offset),
and the file's own first record becomes its header. Files with more columns are read again with more.

Writers keep white space, double embedded quotes and quote fields holding commas, quotes or line
breaks, so values round-trip exactly; null is an unquoted empty field, empty text is ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rostermill.functions.text import strip_bom

# Marker that never occurs in data; reading with it as the null token keeps quoted empty text as ''.
NULL_SENTINEL = "\u0000"
DEFAULT_WIDTH = 64

READ_OPTIONS = {"multiLine": "true", "escape": '"', "quote": '"', "nullValue": NULL_SENTINEL,
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
WRITE_OPTIONS = {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def csv_field(c: Column) -> Column:
    """One CSV field: null as nothing, quoted when it holds a comma, quote, line break or is empty."""
    needs_quotes = c.rlike('[",\r\n]') | (c == "")
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)


def csv_line(cells: Column) -> Column:
    return F.array_join(F.transform(cells, csv_field), ",")


def write_line_files(lines: DataFrame, out_dir: str, file_cols: list[str], order_col: str,
                     cells_col: str = "cells", mode: str = "errorifexists", replace_only_written: bool = False) -> None:
    """Write one CSV file per distinct ``file_cols`` value, records in ``order_col`` order.

    Each file's records go to one writer task (a file cannot be written by two), sorted within the
    task; the directory layout is ``out_dir/<col>=<value>/...``. With ``replace_only_written`` the
    write replaces just the files present in ``lines`` and leaves every other file in place.
    """
    text = (lines.repartition(*file_cols).sortWithinPartitions(*file_cols, order_col)
            .select(*file_cols, csv_line(F.col(cells_col)).alias("value")))
    w = text.write.mode(mode).partitionBy(*file_cols).option("encoding", "UTF-8")
    if replace_only_written:
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    w.text(out_dir)


# A record whose number of fields differs from the schema's is also given whole, in this column.
RECORD = "__record"


def _wide_schema(width: int, file_cols: list[str]) -> StructType:
    return StructType([StructField(f"c{i}", StringType()) for i in range(width)] + [StructField(RECORD, StringType())]
                      + [StructField(c, StringType()) for c in file_cols])


def field_count(record: Column) -> Column:
    """Fields in the text of a record: one more than its commas outside quotes."""
    bare = F.regexp_replace(record, '"[^"]*+"', "")
    return F.char_length(bare) - F.char_length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def numbered_records(spark: SparkSession, root: str | list[str], file_cols: list[str], width: int = DEFAULT_WIDTH,
                     base: str | None = None) -> DataFrame:
    """Every record of every file under ``root`` as ``(file_cols..., rec_no, cells)``, 0-based per file.

    ``file_cols`` are partition directories (``col=value``) and are read as text, never inferred; ``base`` is the
    folder they start in when ``root`` lists some of them. ``cells`` has as many entries as the file's longest record
    has fields, empty ones included; ``__full`` marks files with more than ``width``.
    """
    reader = spark.read.schema(_wide_schema(width, file_cols)).options(**READ_OPTIONS).option("columnNameOfCorruptRecord", RECORD)
    raw = (reader.option("basePath", base) if base else reader).csv(root).withColumn("__mid", F.monotonically_increasing_id())
    cells = F.array(*[F.col(f"c{i}") for i in range(width)])
    last = F.array_max(F.transform(cells, lambda v, i: F.when(v.isNotNull(), i)))
    # A stray quote can hide commas, but no field with a value.
    fields = F.greatest(F.coalesce(field_count(F.col(RECORD)), F.lit(width)), last + 1)
    rec = raw.select(*file_cols, "__mid", cells.alias("cells"), fields.alias("__fields"))
    per_file = rec.groupBy(*file_cols).agg(F.min("__mid").alias("__first"), F.max("__fields").alias("__width"))
    rec = rec.join(per_file, file_cols)
    return rec.select(*file_cols, (F.col("__mid") - F.col("__first")).cast("int").alias("rec_no"),
                      F.slice("cells", F.lit(1), F.col("__width")).alias("cells"), (F.col("__width") > width).alias("__full"))


def whole_records(spark: SparkSession, root: str | list[str], file_cols: list[str], width: int = DEFAULT_WIDTH,
                  base: str | None = None) -> DataFrame:
    """``numbered_records`` read with as many columns as the widest file needs, at least ``width``."""
    while True:
        rec = numbered_records(spark, root, file_cols, width, base)
        if rec.where("__full").isEmpty():
            return rec
        width *= 2


def scan_reports(spark: SparkSession, root: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Long form of every CSV report under ``root/folder=<f>/file_name=<n>/``.

    One row per data record and column: folder, file_name, row_no (1-based after the header),
    position, header (BOM and white space removed, null if empty) and value (null if empty).
    """
    rec = whole_records(spark, root, ["folder", "file_name"], width)
    header = rec.where(F.col("rec_no") == 0).select("folder", "file_name", F.col("cells").alias("header"))
    data = rec.where(F.col("rec_no") > 0).join(header, ["folder", "file_name"])
    width_of = F.greatest(F.size("cells"), F.size("header"))
    pairs = F.transform(F.sequence(F.lit(0), width_of - 1), lambda i: F.struct(
        i.alias("position"), F.get(F.col("header"), i).alias("h"), F.get(F.col("cells"), i).alias("v")))
    out = data.select("folder", "file_name", F.col("rec_no").alias("row_no"), F.inline(pairs))
    name = strip_bom(F.col("h"))
    return out.select("folder", "file_name", "row_no", "position",
                      F.when(name != "", name).alias("header"), F.when(F.col("v") != "", F.col("v")).alias("value"))


def write_csv(df: DataFrame, path: str, columns: list[str], mode: str = "errorifexists",
              partition_by: list[str] | None = None) -> None:
    """Write ``columns`` in this order as CSV with a header line, keeping white space exactly."""
    cols = [F.col(f"`{c}`") for c in [*(partition_by or []), *columns]]
    w = df.select(*cols).write.mode(mode).options(**WRITE_OPTIONS).option("header", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv_by_position(spark: SparkSession, path: str, columns: list[str],
                         file_cols: list[str] | None = None) -> DataFrame:
    """Read CSV files written with a header, by position: every value as text, null as null."""
    schema = StructType([StructField(c, StringType()) for c in columns]
                        + [StructField(c, StringType()) for c in (file_cols or [])])
    return spark.read.schema(schema).options(**READ_OPTIONS).option("header", "true").csv(path)


def read_typed_csv(spark: SparkSession, path: str, columns: list[tuple[str, str]],
                   file_cols: list[str] | None = None) -> DataFrame:
    """Bulk-read CSV files by position into typed columns, failing the read on any malformed record.

    ``columns`` are ``(name, kind)`` with kind ``text``, ``whole`` (``12`` or ``12.0``) or ``date``
    (``YYYY-MM-DD``). A record with the wrong number of fields, or a value that cannot be read as
    its type, raises an error when the data is read; nothing is dropped silently.
    """
    from rostermill.functions.text import whole_number

    names = [n for n, _ in columns]
    schema = StructType([StructField(n, StringType()) for n in names]
                        + [StructField(c, StringType()) for c in (file_cols or [])])
    raw = (spark.read.schema(schema).options(**READ_OPTIONS).option("header", "true")
           .option("mode", "FAILFAST").option("enforceSchema", "true").csv(path))
    out = []
    for name, kind in columns:
        c = F.col(name)
        if kind == "whole":
            v = whole_number(c)
        elif kind == "date":
            v = F.try_to_date(c, "yyyy-MM-dd")
        else:
            out.append(c)
            continue
        bad = c.isNotNull() & v.isNull()
        out.append(F.when(bad, F.raise_error(F.concat(F.lit(f"unreadable {name}: "), c))).otherwise(v).alias(name))
    return raw.select(*(file_cols or []), *out)


def header_records(spark: SparkSession, root: str, file_cols: list[str], width: int = DEFAULT_WIDTH) -> DataFrame:
    """The first record of each file: ``(file_cols..., header array<string>)``."""
    rec = whole_records(spark, root, file_cols, width)
    return rec.where(F.col("rec_no") == 0).select(*file_cols, F.col("cells").alias("header"))
