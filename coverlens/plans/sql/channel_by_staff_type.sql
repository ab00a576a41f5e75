-- channel_by_staff_type: reference result in DuckDB SQL over the exports registered as views.
SELECT staff_type,
  nullif(count(*) FILTER (WHERE ussd_pin IS NULL), 0) AS ussd_0, nullif(count(*) FILTER (WHERE ussd_pin IS NOT NULL), 0) AS ussd_1
FROM users WHERE staff_type IS NOT NULL GROUP BY staff_type
