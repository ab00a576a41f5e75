-- column_null_profile: reference result in DuckDB SQL over the exports registered as views.
SELECT 'marks' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count, count(DISTINCT "id") AS distinct_count FROM marks
UNION ALL
SELECT 'marks' AS table_name, 'classGroupId' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "classGroupId" IS NULL) AS null_count, count(DISTINCT "classGroupId") AS distinct_count FROM marks
UNION ALL
SELECT 'marks' AS table_name, 'courseId' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "courseId" IS NULL) AS null_count, count(DISTINCT "courseId") AS distinct_count FROM marks
UNION ALL
SELECT 'marks' AS table_name, 'unitId' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "unitId" IS NULL) AS null_count, count(DISTINCT "unitId") AS distinct_count FROM marks
UNION ALL
SELECT 'marks' AS table_name, 'lessonId' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "lessonId" IS NULL) AS null_count, count(DISTINCT "lessonId") AS distinct_count FROM marks
UNION ALL
SELECT 'marks' AS table_name, 'academicYearId' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "academicYearId" IS NULL) AS null_count, count(DISTINCT "academicYearId") AS distinct_count FROM marks
UNION ALL
SELECT 'marks' AS table_name, 'academicTermId' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "academicTermId" IS NULL) AS null_count, count(DISTINCT "academicTermId") AS distinct_count FROM marks
UNION ALL
SELECT 'marks' AS table_name, 'assessmentType' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "assessmentType" IS NULL) AS null_count, count(DISTINCT "assessmentType") AS distinct_count FROM marks
UNION ALL
SELECT 'marks' AS table_name, 'total_marks' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "total_marks" IS NULL) AS null_count, count(DISTINCT "total_marks") AS distinct_count FROM marks
UNION ALL
SELECT 'marks' AS table_name, 'operator' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "operator" IS NULL) AS null_count, count(DISTINCT "operator") AS distinct_count FROM marks
UNION ALL
SELECT 'marks' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "created_at" IS NULL) AS null_count, count(DISTINCT "created_at") AS distinct_count FROM marks
UNION ALL
SELECT 'marks' AS table_name, 'approved_by' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "approved_by" IS NULL) AS null_count, count(DISTINCT "approved_by") AS distinct_count FROM marks
UNION ALL
SELECT 'marks' AS table_name, 'approved_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "approved_at" IS NULL) AS null_count, count(DISTINCT "approved_at") AS distinct_count FROM marks
UNION ALL
SELECT 'marks' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "status" IS NULL) AS null_count, count(DISTINCT "status") AS distinct_count FROM marks
UNION ALL
SELECT 'users' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count, count(DISTINCT "id") AS distinct_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'staff_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "staff_id" IS NULL) AS null_count, count(DISTINCT "staff_id") AS distinct_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'school_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "school_id" IS NULL) AS null_count, count(DISTINCT "school_id") AS distinct_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'staff_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "staff_type" IS NULL) AS null_count, count(DISTINCT "staff_type") AS distinct_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'password' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "password" IS NULL) AS null_count, count(DISTINCT "password") AS distinct_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'ussd_pin' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "ussd_pin" IS NULL) AS null_count, count(DISTINCT "ussd_pin") AS distinct_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "created_at" IS NULL) AS null_count, count(DISTINCT "created_at") AS distinct_count FROM users
UNION ALL
SELECT 'staff' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count, count(DISTINCT "id") AS distinct_count FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'names' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "names" IS NULL) AS null_count, count(DISTINCT "names") AS distinct_count FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'gender' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "gender" IS NULL) AS null_count, count(DISTINCT "gender") AS distinct_count FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "created_at" IS NULL) AS null_count, count(DISTINCT "created_at") AS distinct_count FROM staff
UNION ALL
SELECT 'staff_registration' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count, count(DISTINCT "id") AS distinct_count FROM staff_registration
UNION ALL
SELECT 'staff_registration' AS table_name, 'staff_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "staff_id" IS NULL) AS null_count, count(DISTINCT "staff_id") AS distinct_count FROM staff_registration
UNION ALL
SELECT 'staff_registration' AS table_name, 'school_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "school_id" IS NULL) AS null_count, count(DISTINCT "school_id") AS distinct_count FROM staff_registration
UNION ALL
SELECT 'staff_registration' AS table_name, 'position' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "position" IS NULL) AS null_count, count(DISTINCT "position") AS distinct_count FROM staff_registration
UNION ALL
SELECT 'staff_registration' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "status" IS NULL) AS null_count, count(DISTINCT "status") AS distinct_count FROM staff_registration
UNION ALL
SELECT 'staff_registration' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "created_at" IS NULL) AS null_count, count(DISTINCT "created_at") AS distinct_count FROM staff_registration
UNION ALL
SELECT 'entity' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count, count(DISTINCT "id") AS distinct_count FROM entity
UNION ALL
SELECT 'entity' AS table_name, 'code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "code" IS NULL) AS null_count, count(DISTINCT "code") AS distinct_count FROM entity
UNION ALL
SELECT 'entity' AS table_name, 'full_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "full_name" IS NULL) AS null_count, count(DISTINCT "full_name") AS distinct_count FROM entity
UNION ALL
SELECT 'entity' AS table_name, 'location_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "location_id" IS NULL) AS null_count, count(DISTINCT "location_id") AS distinct_count FROM entity
UNION ALL
SELECT 'entity' AS table_name, 'ownership_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "ownership_type" IS NULL) AS null_count, count(DISTINCT "ownership_type") AS distinct_count FROM entity
UNION ALL
SELECT 'entity' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "created_at" IS NULL) AS null_count, count(DISTINCT "created_at") AS distinct_count FROM entity
UNION ALL
SELECT 'class_group' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count, count(DISTINCT "id") AS distinct_count FROM class_group
UNION ALL
SELECT 'class_group' AS table_name, 'grade_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "grade_id" IS NULL) AS null_count, count(DISTINCT "grade_id") AS distinct_count FROM class_group
UNION ALL
SELECT 'class_group' AS table_name, 'school_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "school_id" IS NULL) AS null_count, count(DISTINCT "school_id") AS distinct_count FROM class_group
UNION ALL
SELECT 'class_group' AS table_name, 'tag_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tag_name" IS NULL) AS null_count, count(DISTINCT "tag_name") AS distinct_count FROM class_group
UNION ALL
SELECT 'class_group' AS table_name, 'class_size' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "class_size" IS NULL) AS null_count, count(DISTINCT "class_size") AS distinct_count FROM class_group
UNION ALL
SELECT 'class_group' AS table_name, 'period_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "period_id" IS NULL) AS null_count, count(DISTINCT "period_id") AS distinct_count FROM class_group
UNION ALL
SELECT 'class_group' AS table_name, 'combination_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "combination_id" IS NULL) AS null_count, count(DISTINCT "combination_id") AS distinct_count FROM class_group
UNION ALL
SELECT 'class_group' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "created_at" IS NULL) AS null_count, count(DISTINCT "created_at") AS distinct_count FROM class_group
UNION ALL
SELECT 'class_group' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "updated_at" IS NULL) AS null_count, count(DISTINCT "updated_at") AS distinct_count FROM class_group
UNION ALL
SELECT 'locations' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count, count(DISTINCT "id") AS distinct_count FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "name" IS NULL) AS null_count, count(DISTINCT "name") AS distinct_count FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "code" IS NULL) AS null_count, count(DISTINCT "code") AS distinct_count FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'parent_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "parent_id" IS NULL) AS null_count, count(DISTINCT "parent_id") AS distinct_count FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'location_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "location_type" IS NULL) AS null_count, count(DISTINCT "location_type") AS distinct_count FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'description' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "description" IS NULL) AS null_count, count(DISTINCT "description") AS distinct_count FROM locations
UNION ALL
SELECT 'grades' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count, count(DISTINCT "id") AS distinct_count FROM grades
UNION ALL
SELECT 'grades' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "name" IS NULL) AS null_count, count(DISTINCT "name") AS distinct_count FROM grades
UNION ALL
SELECT 'grades' AS table_name, 'short_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "short_name" IS NULL) AS null_count, count(DISTINCT "short_name") AS distinct_count FROM grades
UNION ALL
SELECT 'grades' AS table_name, 'level_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "level_id" IS NULL) AS null_count, count(DISTINCT "level_id") AS distinct_count FROM grades
UNION ALL
SELECT 'levels' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count, count(DISTINCT "id") AS distinct_count FROM levels
UNION ALL
SELECT 'levels' AS table_name, 'title' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "title" IS NULL) AS null_count, count(DISTINCT "title") AS distinct_count FROM levels
UNION ALL
SELECT 'levels' AS table_name, 'short_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "short_name" IS NULL) AS null_count, count(DISTINCT "short_name") AS distinct_count FROM levels
UNION ALL
SELECT 'courses' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count, count(DISTINCT "id") AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "name" IS NULL) AS null_count, count(DISTINCT "name") AS distinct_count FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'level_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "level_id" IS NULL) AS null_count, count(DISTINCT "level_id") AS distinct_count FROM courses
UNION ALL
SELECT 'periods' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS null_count, count(DISTINCT "id") AS distinct_count FROM periods
UNION ALL
SELECT 'periods' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "name" IS NULL) AS null_count, count(DISTINCT "name") AS distinct_count FROM periods
UNION ALL
SELECT 'periods' AS table_name, 'parent_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "parent_id" IS NULL) AS null_count, count(DISTINCT "parent_id") AS distinct_count FROM periods
UNION ALL
SELECT 'periods' AS table_name, 'start_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "start_date" IS NULL) AS null_count, count(DISTINCT "start_date") AS distinct_count FROM periods
UNION ALL
SELECT 'periods' AS table_name, 'end_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "end_date" IS NULL) AS null_count, count(DISTINCT "end_date") AS distinct_count FROM periods
UNION ALL
SELECT 'sheet_rows' AS table_name, 'book' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "book" IS NULL) AS null_count, count(DISTINCT "book") AS distinct_count FROM sheet_rows
UNION ALL
SELECT 'sheet_rows' AS table_name, 'sheet' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "sheet" IS NULL) AS null_count, count(DISTINCT "sheet") AS distinct_count FROM sheet_rows
UNION ALL
SELECT 'sheet_rows' AS table_name, 'row_num' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "row_num" IS NULL) AS null_count, count(DISTINCT "row_num") AS distinct_count FROM sheet_rows
UNION ALL
SELECT 'sheet_rows' AS table_name, 'cells' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "cells" IS NULL) AS null_count, count(DISTINCT "cells") AS distinct_count FROM sheet_rows
