-- district_scorecard: reference result in DuckDB SQL. A report name in braces stands for that report's own SQL.
WITH heads AS (
  SELECT l.name AS district, sum(h.headcount) AS headcount
  FROM (SELECT DISTINCT name, code FROM locations WHERE location_type = 'DISTRICT') l
  JOIN {district_headcount_ingest} h ON h.district_code = l.code GROUP BY l.name
),
staff_counts AS (SELECT district, count(*) AS registered FROM {registered_staff} GROUP BY district),
school_counts AS (
  SELECT district, count(*) AS schools, count(*) FILTER (band = 'below 10%') AS schools_below_10 FROM {school_registration} GROUP BY district
),
class_counts AS (
  SELECT district, count(*) AS classes, count(*) FILTER (submitted = 0) AS silent_classes,
         coalesce(sum(expected), 0) AS expected, sum(submitted) AS submitted
  FROM {class_completion} GROUP BY district
),
contacts AS (SELECT district_key, count(*) AS inspectors FROM {inspector_contacts_ingest} GROUP BY district_key)
SELECT d.district, coalesce(registered, 0) AS registered, headcount,
       coalesce(registered, 0) / nullif(headcount, 0) AS coverage,
       coalesce(schools, 0) AS schools, coalesce(schools_below_10, 0) AS schools_below_10,
       coalesce(classes, 0) AS classes, coalesce(silent_classes, 0) AS silent_classes,
       coalesce(expected, 0) AS expected, coalesce(submitted, 0) AS submitted,
       submitted / nullif(expected, 0) AS completion, coalesce(inspectors, 0) AS inspectors
FROM (SELECT DISTINCT district FROM {location_dim} WHERE district IS NOT NULL) d
LEFT JOIN staff_counts USING (district)
LEFT JOIN heads USING (district)
LEFT JOIN school_counts USING (district)
LEFT JOIN class_counts USING (district)
LEFT JOIN contacts ON district_key = lower(regexp_replace(d.district, '^\s+|\s+$', '', 'g'))
