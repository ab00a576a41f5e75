-- users_ingest: reference result in DuckDB SQL over the exports registered as views.
SELECT id, staff_id, school_id, upper(regexp_replace(staff_type, '^\s+|\s+$', '', 'g')) AS staff_type,
  CASE WHEN password IS NULL THEN 0 ELSE 1 END AS web, CASE WHEN ussd_pin IS NULL THEN 0 ELSE 1 END AS ussd, created_at
FROM users
