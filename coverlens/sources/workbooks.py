"""Typed rows from spreadsheet workbooks stored as sheet rows.

A workbook arrives as rows of ``sheet_rows``: ``book``, ``sheet``, ``row_num`` (1 is the
header) and ``cells`` (text left to right, trailing empty cells missing). Cells are mapped
to fields through each book's own header row, so a book with reordered columns still reads
correctly; a header name that is absent falls back to its usual position.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens import config
from coverlens.functions.columns import is_digits, normalise_key, parse_count, strip_ws
from coverlens.sources.files import output_root
from coverlens.sources.tables import read_table


def _glob_to_like(pattern: str) -> str:
    return pattern.replace("_", "\\_").replace("*", "%")


def sheet_rows(spark: SparkSession, base: str, book: str, sheet: str) -> DataFrame:
    """Rows of one sheet of the matching books (``book`` may hold ``*``), one per row number.

    Repeated export lines (same book, sheet and row number) are copies and count once.
    """
    rows = read_table(spark, base, "sheet_rows")
    match = F.col("book").like(_glob_to_like(book)) if "*" in book else F.col("book") == book
    return rows.where(match & (F.col("sheet") == sheet)).dropDuplicates(["book", "sheet", "row_num"])


def map_by_header(rows: DataFrame, header: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Body rows (row_num > 1) with one text column per header name, named by ``fields``.

    The position of each header name is looked up in the book's row 1 (trimmed, any case);
    a cell beyond the end of its row is null.
    """
    heads = rows.where(F.col("row_num") == 1).select(
        F.col("book").alias("__hbook"),
        F.col("sheet").alias("__hsheet"),
        F.transform("cells", lambda c: F.lower(strip_ws(c))).alias("__header"),
    )
    body = rows.where(F.col("row_num") != 1)
    joined = body.join(
        heads, (F.col("book") == F.col("__hbook")) & (F.col("sheet") == F.col("__hsheet")), "left"
    )
    cols: list[Column] = [F.col("book"), F.col("sheet"), F.col("row_num")]
    for pos, (name, field) in enumerate(zip(header, fields), start=1):
        found = F.array_position(F.col("__header"), name.lower()).cast("int")
        idx = F.when(found > 0, found).otherwise(F.lit(pos))
        cols.append(F.try_element_at(F.col("cells"), idx).alias(field))
    return joined.select(*cols)


def _school_headcount_lines(spark: SparkSession, base: str) -> DataFrame:
    rows = sheet_rows(spark, base, config.SCHOOL_HEADCOUNT_BOOKS, config.SCHOOL_HEADCOUNT_SHEET)
    return map_by_header(rows, config.SCHOOL_HEADCOUNT_HEADER, ("raw_code", "raw_name", "raw_count"))


def school_headcount_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed roster rows of the school headcount workbooks: code, name and staff count.

    Only lines whose trimmed code is all ASCII digits are kept (the rest go to
    ``school_headcount_quarantine``); code and name are trimmed; the count is parsed with
    ``parse_count``. A school listed twice stays as two rows.
    """
    lines = _school_headcount_lines(spark, base)
    return lines.where(is_digits(strip_ws("raw_code"))).select(
        "book",
        "row_num",
        strip_ws("raw_code").alias("school_code"),
        strip_ws("raw_name").alias("school_name"),
        parse_count("raw_count").alias("headcount"),
    )


def school_headcount_quarantine(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Lines of the school headcount workbooks that are no roster rows, with the reason.

    These are the lines that ``school_headcount_ingest`` leaves out. ``reason`` is ``empty_row``
    if no cell has text, ``no_code`` if only the code is missing, and ``bad_code`` if the code is
    not all digits. The table is written to ``<root>/curated/school_headcount_quarantine``.
    """
    lines = _school_headcount_lines(spark, base).where(~F.coalesce(is_digits(strip_ws("raw_code")), F.lit(False)))
    cells = sheet_rows(spark, base, config.SCHOOL_HEADCOUNT_BOOKS, config.SCHOOL_HEADCOUNT_SHEET).select("book", "row_num", "cells")
    has_text = lambda c: F.coalesce(strip_ws(c), F.lit("")) != ""
    reason = (
        F.when(has_text(F.col("raw_code")), "bad_code")
        .when(F.exists(F.coalesce("cells", F.array().cast("array<string>")), has_text), "no_code").otherwise("empty_row")
    )
    path = os.path.join(output_root(spark, base, out), "curated", "school_headcount_quarantine")
    lines.join(cells, ["book", "row_num"]).select("book", "row_num", "cells", reason.alias("reason")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def district_headcount_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the district headcount workbook: district code and number of teachers."""
    rows = sheet_rows(spark, base, config.DISTRICT_HEADCOUNT_BOOK, config.DISTRICT_HEADCOUNT_SHEET)
    lines = map_by_header(rows, config.DISTRICT_HEADCOUNT_HEADER, ("raw_code", "raw_count"))
    return lines.where(is_digits(strip_ws("raw_code"))).select(
        "row_num", strip_ws("raw_code").alias("district_code"), parse_count("raw_count").alias("headcount")
    )


def inspector_contacts_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Recipient rows of the inspector contact workbook with a normalised district key.

    Lines lacking a district or an e-mail are skipped; ``district_key`` is the trimmed,
    lower-cased district, so case and padding do not matter when matching.
    """
    rows = sheet_rows(spark, base, config.CONTACTS_BOOK, config.CONTACTS_SHEET)
    lines = map_by_header(rows, config.CONTACTS_HEADER, ("raw_district", "raw_email"))
    d = strip_ws("raw_district")
    e = strip_ws("raw_email")
    return lines.where((F.coalesce(d, F.lit("")) != "") & (F.coalesce(e, F.lit("")) != "")).select(
        "row_num", d.alias("district"), e.alias("email"), normalise_key("raw_district").alias("district_key")
    )


def headcount_sheet_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per school headcount workbook: rows, non-code rows and code rows split by count quality.

    blank: count cell missing, empty or a null token; unreadable: other text that does not
    parse; zero: parses to 0; usable: parses to a positive number. duplicate_codes counts
    distinct codes appearing on two or more code rows of the book.
    """
    lines = _school_headcount_lines(spark, base)
    code = strip_ws("raw_code")
    is_code = F.coalesce(is_digits(code), F.lit(False))
    raw = F.lower(strip_ws("raw_count"))
    blank = F.col("raw_count").isNull() | raw.isin(*config.NULL_TOKENS)
    value = parse_count("raw_count")
    t = lines.select(
        "book",
        code.alias("code"),
        is_code.alias("is_code"),
        (is_code & blank).alias("blank"),
        (is_code & ~blank & value.isNull()).alias("unreadable"),
        (is_code & (value == 0)).alias("zero"),
        (is_code & (value > 0)).alias("usable"),
    )
    per_book = t.groupBy("book").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("is_code")).alias("non_code"),
        F.count_if("blank").alias("blank"),
        F.count_if("unreadable").alias("unreadable"),
        F.count_if("zero").alias("zero"),
        F.count_if("usable").alias("usable"),
    )
    dups = (
        t.where("is_code").groupBy("book", "code").count().where(F.col("count") >= 2)
        .groupBy("book").agg(F.count(F.lit(1)).alias("duplicate_codes"))
    )
    return per_book.join(dups, "book", "left").select(
        "book", "rows", "non_code", "blank", "unreadable", "zero", "usable",
        F.coalesce("duplicate_codes", F.lit(0)).cast("bigint").alias("duplicate_codes"),
    )
