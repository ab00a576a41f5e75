"""Declared schemas of the exports. Reads use these instead of inferring types."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MARKS = _struct(
    ("id", _L), ("classGroupId", _L), ("courseId", _L), ("unitId", _L), ("lessonId", _L),
    ("academicYearId", _L), ("academicTermId", _L), ("assessmentType", _L),
    ("total_marks", T.DoubleType()), ("operator", _L), ("created_at", _TS),
    ("approved_by", _L), ("approved_at", _TS), ("status", _S),
)
USERS = _struct(
    ("id", _L), ("staff_id", _L), ("school_id", _L), ("staff_type", _S),
    ("password", _S), ("ussd_pin", _S), ("created_at", _TS),
)
STAFF = _struct(("id", _L), ("names", _S), ("gender", _S), ("created_at", _TS))
STAFF_REGISTRATION = _struct(
    ("id", _L), ("staff_id", _L), ("school_id", _L), ("position", _S), ("status", _S), ("created_at", _TS),
)
ENTITY = _struct(
    ("id", _L), ("code", _S), ("full_name", _S), ("location_id", _L), ("ownership_type", _S), ("created_at", _TS),
)
CLASS_GROUP = _struct(
    ("id", _L), ("grade_id", _L), ("school_id", _L), ("tag_name", _S), ("class_size", _L),
    ("period_id", _L), ("combination_id", _L), ("created_at", _TS), ("updated_at", _TS),
)
LOCATIONS = _struct(
    ("id", _L), ("name", _S), ("code", _S), ("parent_id", _L), ("location_type", _S), ("description", _S),
)
GRADES = _struct(("id", _L), ("name", _S), ("short_name", _S), ("level_id", _L))
LEVELS = _struct(("id", _L), ("title", _S), ("short_name", _S))
COURSES = _struct(("id", _L), ("name", _S), ("level_id", _L))
PERIODS = _struct(("id", _L), ("name", _S), ("parent_id", _L), ("start_date", T.DateType()), ("end_date", T.DateType()))
SHEET_ROWS = _struct(("book", _S), ("sheet", _S), ("row_num", T.IntegerType()), ("cells", T.ArrayType(_S)))
REGISTRATION_SNAPSHOTS = _struct(("run_date", T.DateType()), ("province", _S), ("district", _S), ("registered", _L), ("headcount", _L))
# Marks delivered after the export: corrected, withdrawn and new ones, each line one version of a mark.
MARK_CHANGES = T.StructType([*MARKS.fields, *_struct(("updated_at", _TS), ("withdrawn", T.BooleanType()), ("delivery", _L)).fields])
HEADCOUNT_RETURNS = _struct(
    ("id", _L), ("returned_on", T.DateType()), ("school_code", _S), ("school_name", _S), ("staff_count", _L), ("file_name", _S), ("content", T.BinaryType()),
)
SCORE_SHEETS = _struct(
    ("id", _L), ("class_group_id", _L), ("course_id", _L), ("term_id", _L), ("held_on", T.DateType()), ("scores", T.ArrayType(T.DoubleType())),
)

TABLES: dict[str, T.StructType] = {
    "marks": MARKS,
    "users": USERS,
    "staff": STAFF,
    "staff_registration": STAFF_REGISTRATION,
    "entity": ENTITY,
    "class_group": CLASS_GROUP,
    "locations": LOCATIONS,
    "grades": GRADES,
    "levels": LEVELS,
    "courses": COURSES,
    "periods": PERIODS,
    "sheet_rows": SHEET_ROWS,
    "registration_snapshots": REGISTRATION_SNAPSHOTS,
    "mark_changes": MARK_CHANGES,
    "headcount_returns": HEADCOUNT_RETURNS,
    "score_sheets": SCORE_SHEETS,
}

# Tables whose size is fixed by the domain (a country's place tree, its grades, levels,
# subjects and calendar), so they may be broadcast to every task.
FIXED_SIZE_TABLES = frozenset({"locations", "grades", "levels", "courses", "periods"})
