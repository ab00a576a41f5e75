"""CSV exports give the reports that Parquet gives; the report catalog names districts as written."""

from __future__ import annotations

import datetime as dt
import os

from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlens.plans import submissions
from coverlens.plans.completion import class_completion, level_completion
from coverlens.plans.ingest import EXPORTS, SECRETS, csv_exports_ingest
from coverlens.plans.jobs import school_registration_files
from coverlens.plans.registration import school_registration
from coverlens.sources import schemas
from coverlens.sources.files import csv_scan, csv_sink, in_pieces, partitioned_csv_sink, report_catalog
from coverlens.sources.tables import read_table
from coverlens.sources.workbooks import school_headcount_ingest, school_headcount_quarantine, sheet_rows
from tests.conftest import assert_same_rows, data_dir

DAY = dt.date(2024, 3, 5)


def write_exports(spark, folder: str, tables: dict[str, tuple[str, list]]) -> str:
    for name, (schema, rows) in tables.items():
        csv_sink(spark.createDataFrame(rows, schema), os.path.join(folder, f"{name}.csv"), single_file=True)
    return folder


def test_reports_from_csv(spark, scratch):
    for name in ("marks", "staff_registration", "staff", "entity", "class_group", "locations", "grades", "levels", "courses", "periods"):
        csv_sink(read_table(spark, data_dir("odd"), name), os.path.join(scratch, f"{name}.csv"))
    assert_same_rows(level_completion(spark, scratch).collect(), level_completion(spark, data_dir("odd")).collect(), "CSV against Parquet")


def test_latin1_and_text_as_stored(spark, scratch):
    os.makedirs(os.path.join(scratch, "entity.csv"))
    with open(os.path.join(scratch, "entity.csv", "a.csv"), "w", encoding="latin-1") as f:
        f.write('full_name,id,code\n" École ""A"", Nord ",1,0101000001\nNULL,2,\n')
    spark.conf.set("coverlens.csv.encoding.entity", "ISO-8859-1")
    try:
        rows = read_table(spark, scratch, "entity").select("id", "code", "full_name").collect()
    finally:
        spark.conf.unset("coverlens.csv.encoding.entity")
    assert sorted(map(tuple, rows)) == [(1, "0101000001", ' École "A", Nord '), (2, None, None)]


def test_typed_cells_with_outer_spaces(spark, scratch):
    os.makedirs(os.path.join(scratch, "t.csv"))
    with open(os.path.join(scratch, "t.csv", "a.csv"), "w", encoding="utf-8") as f:
        f.write('n,x,at,day,text\n" 7\t","\n1.5 "," 2024-01-02 03:04:05.000006\f","\t2024-01-02 "," 7 "\n" NULL ",NaN,\u00a02024-01-02,"2024-01-02 \u0085",\n" "," NaN ",x,," "\n')
    table = csv_scan(spark, os.path.join(scratch, "t.csv"), T.StructType.fromDDL("n long, x double, at timestamp_ntz, day date, text string"))
    assert list(map(repr, map(tuple, table.collect()))) == list(map(repr, [
        (7, 1.5, dt.datetime(2024, 1, 2, 3, 4, 5, 6), dt.date(2024, 1, 2), " 7 "), (None,) * 5, (None, float("nan"), None, None, " ")]))
    # Numbers and times are read without a pattern search in every cell.
    plan = table.select("n", "x", "at")._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan


def one_village(spark, folder: str) -> str:
    """Tables made up for the tests: a school with two classes, of which one has marks."""
    marks = [(1, 10, 5, 7, 101, 1), (1, 10, 5, 7, 101, 1), (2, 10, 5, 7, 101, 3), (3, 10, 5, 7, 102, 1), (4, 10, 5, None, 101, 1), (5, 10, 99, 7, 101, 1), (6, 10, 5, 7, 101, 7)]
    return write_exports(spark, folder, {
        "locations": ("id long, name string, code string, parent_id long, location_type string", [
            (1, "P", "1", None, "PROVINCE"), (2, "D", "11", 1, "DISTRICT"), (3, "S", "1101", 2, "SECTOR"), (4, "C", "110101", 3, "CELL"), (5, "V", "11010101", 4, "VILLAGE")]),
        "entity": ("id long, code string, full_name string, location_id long, ownership_type string", [(20, "1101000001", "School", 5, "PUBLIC")]),
        "levels": ("id long, title string, short_name string", [(30, "Primary", "PR")]),
        "grades": ("id long, name string, short_name string, level_id long", [(40, "Primary 3", "P3", 30)]),
        "class_group": ("id long, grade_id long, school_id long, tag_name string", [(10, 40, 20, "A"), (11, 40, 20, "B")]),
        "courses": ("id long, name string, level_id long", [(5, "Maths", 30)]),
        "staff": ("id long, names string", [(50, "Teacher")]),
        "staff_registration": ("id long, staff_id long, school_id long", [(7, 50, 20)]),
        "periods": ("id long, name string, parent_id long", [(101, "Term 1/2022/23", 100), (102, "Term 2/2022/23", 100), (100, "2022/23", None)]),
        "marks": ("id long, classGroupId long, courseId long, operator long, academicTermId long, assessmentType long", marks),
    })


def test_completion_worked_out_by_hand(spark, scratch):
    """One village, two classes: nine subjects of primary level expect 18 marks each in a term."""
    base = one_village(spark, scratch)
    rows = {r["stream"]: (r["expected"], r["submitted"], r["completion"]) for r in class_completion(spark, base).collect()}
    # Of the marks only 1 and 2 count: the others repeat, lack a teacher, course or type, or are of another term.
    assert rows == {"A": (18, 2, 2 / 18), "B": (18, 0, 0.0)}
    assert [tuple(r) for r in level_completion(spark, base).collect()] == [("D", "Primary", "36", "2", "5.6%")]


def test_catalog_round_trip(spark, scratch):
    assert report_catalog(spark, scratch, DAY).collect() == []
    names = ["A+B", "50% / x", "C D", "É", "e%2Bf"]
    partitioned_csv_sink(spark.createDataFrame([(n, 1) for n in names], "district string, n int"), scratch, "bands", DAY)
    assert {r["district"] for r in report_catalog(spark, scratch, DAY).collect()} == set(names)


def test_every_roster_line_is_used_or_set_aside(spark, scratch):
    base = data_dir("odd")
    lines = sheet_rows(spark, base, "school_headcount_*.xlsx", "Teachers per school").where(F.col("row_num") > 1)
    aside = school_headcount_quarantine(spark, base, scratch)
    used = school_headcount_ingest(spark, base)
    assert {r[0] for r in aside.select("reason").distinct().collect()} <= {"empty_row", "no_code", "bad_code"} and aside.count() > 0
    assert_same_rows(used.select("book", "row_num").collect() + aside.select("book", "row_num").collect(), lines.select("book", "row_num").collect())


def test_csv_keeps_awkward_text(spark, scratch):
    texts = ['a,b', '"', 'say ""', "two\nlines", "cr\rlf\r\nend", " outer ", "\\", 'back\\"slash', "É", "0101", "#x", "\ttab\t", "\r"]
    rows = [(i, t, t) for i, t in enumerate(texts)]
    schema = "id long, name string, last string"
    csv_sink(spark.createDataFrame(rows, schema), os.path.join(scratch, "t.csv"), single_file=True)
    back = csv_scan(spark, os.path.join(scratch, "t.csv"), T.StructType.fromDDL(schema))
    assert sorted(map(tuple, back.collect())) == rows


def test_single_file_is_computed_by_many_tasks(spark, scratch):
    """The one task that writes a file in order gets rows that others have computed."""
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    path = os.path.join(scratch, "t.csv")
    csv_sink(spark.range(0, 1000, 1, 6).select("id", task("id").alias("task")), path, single_file=True)
    (file,) = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, file), encoding="utf-8") as f:
        rows = [line.split(",") for line in f.read().splitlines()[1:]]
    assert [int(r[0]) for r in rows] == list(range(1000))
    assert len({r[1] for r in rows}) == 6


def test_class_course_table_of_marks_in_pieces(spark, scratch, monkeypatch):
    """Where tables are too large to broadcast, names only go to the task that sums up their class and stay there."""
    monkeypatch.setattr(submissions, "marks_in_pieces", lambda marks, base, *by: marks.repartition(9, *by))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = submissions.submissions_by_class_course(spark, one_village(spark, scratch))
        rows = table.select("district", "school_name", "stream", "teacher", "course", "submitted").collect()
        plan = table._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert [tuple(r) for r in rows] == [("D", "School", "A", "Teacher", "Maths", 2)]
    assert "hashpartitioning(province#" not in plan


def test_inspector_files_replace_their_date_only(spark, scratch):
    base = data_dir("odd")
    want = school_registration(spark, base).select(
        "district", "position", F.coalesce(F.col("headcount").cast("string"), F.lit("school not found")), F.nullif("school_name", F.lit(""))
    ).collect()
    columns = ["district", "position", "total_teachers", "school_name"]
    other = school_registration_files(spark, base, "2024-03-04", scratch)
    for _ in range(2):
        assert_same_rows(school_registration_files(spark, base, DAY, scratch).select(*columns).collect(), want)
    assert other.count() == len(want)
    files = report_catalog(spark, scratch, DAY).collect()
    assert len(files) == len({f["district"] for f in files}) == len({r["district"] for r in want})


def test_large_tables_are_dealt_out_in_small_pieces(spark, scratch):
    """Rows made up for the test, stored as one file and with copies and nulls."""
    path = os.path.join(scratch, "t.parquet")
    spark.range(20_000).selectExpr("id % 15000 as id", "if(id % 3 = 0, null, cast(id as string)) as name").coalesce(1).write.parquet(path)
    table = spark.read.parquet(path)
    pieces = in_pieces(table, path, 4096)
    sizes = [r["count"] for r in pieces.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 20 and max(sizes) <= 20_000 / len(sizes) * 2
    assert pieces.exceptAll(table).isEmpty() and table.exceptAll(pieces).isEmpty()
    by_id = in_pieces(table, path, 4096, by="id").withColumn("piece", F.spark_partition_id()).groupBy("id").agg(F.count_distinct("piece").alias("pieces"))
    assert by_id.where("pieces > 1").isEmpty() and by_id.count() == 15_000
    assert in_pieces(table, path) is table


def test_profile_of_loaded_exports_counts_all_tables_together(spark, scratch):
    empty = {name: (schemas.TABLES[name].simpleString()[7:-1].replace(":", " "), []) for name in EXPORTS}
    levels = [(1, "Primary", None), (1, "Primary", None), (2, " é", "NA"), (None, "", "S")]
    write_exports(spark, scratch, empty | {"levels": ("id long, title string, short_name string", levels)})
    profile = csv_exports_ingest(spark, scratch, os.path.join(scratch, "out"))
    rows = {(r["export"], r["column_name"]): tuple(r)[2:] for r in profile.collect()}
    assert {c: rows.pop(("levels", c)) for c in ("id", "title", "short_name")} == {"id": (4, 3, 2, None), "title": (4, 3, 2, 16), "short_name": (4, 1, 1, 1)}
    assert len(rows) == sum(len(schemas.TABLES[name]) for name in EXPORTS) - len(SECRETS) - 3
    assert set(rows.values()) == {(0, 0, 0, None), (0, 0, 0, 0)}
    # One join names the columns of all exports.
    assert profile._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
