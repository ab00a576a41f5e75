-- account_duplicates_by_staff: reference result in DuckDB SQL over the exports registered as views.
SELECT u.staff_id, s.names, count(*) AS accounts, list_sort(list(u.id)) AS user_ids, min(u.id) AS kept_user_id
FROM users u LEFT JOIN staff s ON s.id = u.staff_id WHERE u.staff_id IS NOT NULL GROUP BY u.staff_id, s.names HAVING count(*) >= 2
