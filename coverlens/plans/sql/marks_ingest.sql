-- marks_ingest: reference result in DuckDB SQL over the exports registered as views.
WITH dm AS (SELECT DISTINCT * FROM marks),
chk AS (
  SELECT dm.*, list_sort(list_filter([
    CASE WHEN dm.classGroupId NOT IN (SELECT id FROM class_group WHERE id IS NOT NULL) OR dm.classGroupId IS NULL THEN 'unknown_class' END,
    CASE WHEN dm.assessmentType IS NULL OR dm.assessmentType NOT BETWEEN 1 AND 6 THEN 'bad_type' END,
    CASE WHEN dm.academicTermId IS NULL OR dm.academicTermId NOT IN (SELECT id FROM periods WHERE parent_id IS NOT NULL) THEN 'bad_term' END,
    CASE WHEN dm.operator IS NULL THEN 'no_operator' END], lambda x: x IS NOT NULL)) AS reasons
  FROM dm
)
SELECT id, classGroupId, courseId, unitId, lessonId, academicYearId, academicTermId, assessmentType, total_marks, operator, created_at, approved_by, approved_at, status FROM chk WHERE len(reasons) = 0
