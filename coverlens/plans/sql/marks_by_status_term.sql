-- marks_by_status_term: reference result in DuckDB SQL over the exports registered as views.
WITH dm AS (SELECT DISTINCT * FROM marks)
, x AS (SELECT p.name AS term, dm.status, count(*) AS marks FROM dm LEFT JOIN periods p ON p.id = dm.academicTermId GROUP BY ALL)
SELECT term, status, marks, marks / sum(marks) OVER (PARTITION BY term) AS share FROM x
