-- marks_duplicate_report: reference result in DuckDB SQL over the exports registered as views.
SELECT id, count(*) AS copies FROM marks GROUP BY id HAVING count(*) > 1
