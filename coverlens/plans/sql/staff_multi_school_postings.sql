-- staff_multi_school_postings: reference result in DuckDB SQL over the exports registered as views.
SELECT r.staff_id, s.names, count(DISTINCT r.school_id) AS schools, list_sort(list(DISTINCT r.school_id)) AS school_ids
FROM staff_registration r LEFT JOIN staff s ON s.id = r.staff_id
WHERE r.staff_id IS NOT NULL AND r.school_id IS NOT NULL GROUP BY r.staff_id, s.names HAVING count(DISTINCT r.school_id) >= 2
