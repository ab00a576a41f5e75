-- unregistered_staff: reference result in DuckDB SQL over the exports registered as views.
SELECT r.staff_id, s.names, count(*) AS active_postings, arg_min(r.school_id, r.id) AS school_id
FROM staff_registration r LEFT JOIN staff s ON s.id = r.staff_id
WHERE r.status = 'ACTIVE' AND r.staff_id IS NOT NULL AND r.staff_id NOT IN (SELECT staff_id FROM users WHERE staff_id IS NOT NULL)
GROUP BY r.staff_id, s.names
