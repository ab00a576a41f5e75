-- term_assignment_check: reference result in DuckDB SQL over the exports registered as views.
WITH dm AS (SELECT DISTINCT * FROM marks)
, x AS (
  SELECT dm.id, dm.academicTermId, dm.academicYearId, dm.created_at, p.id AS pid, p.parent_id, p.start_date, p.end_date
  FROM dm LEFT JOIN (SELECT * FROM periods WHERE parent_id IS NOT NULL) p ON p.id = dm.academicTermId
)
SELECT id, 'term_missing' AS problem, academicTermId, created_at FROM x WHERE pid IS NULL
UNION ALL SELECT id, 'year_mismatch', academicTermId, created_at FROM x WHERE pid IS NOT NULL AND (academicYearId IS NULL OR academicYearId <> parent_id)
UNION ALL SELECT id, 'before_start', academicTermId, created_at FROM x WHERE pid IS NOT NULL AND created_at::DATE < start_date
UNION ALL SELECT id, 'after_end', academicTermId, created_at FROM x WHERE pid IS NOT NULL AND created_at::DATE > end_date
