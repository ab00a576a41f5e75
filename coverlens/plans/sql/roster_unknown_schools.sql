-- roster_unknown_schools: reference result in DuckDB SQL over the exports registered as views.
WITH sh AS (SELECT DISTINCT ON (book, sheet, row_num) * FROM sheet_rows WHERE book LIKE 'school\_headcount\_%.xlsx' ESCAPE '\' AND sheet = 'Teachers per school'),
hdr AS (SELECT book, sheet, list_transform(cells, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS h FROM sh WHERE row_num = 1),
body AS (SELECT sh.*, hdr.h FROM sh LEFT JOIN hdr USING (book, sheet) WHERE sh.row_num <> 1),
shi AS (
  SELECT book, row_num, regexp_replace(cells[coalesce(nullif(list_position(h, 'school_code'), 0), 1)], '^\s+|\s+$', '', 'g') AS school_code, regexp_replace(cells[coalesce(nullif(list_position(h, 'school_name'), 0), 2)], '^\s+|\s+$', '', 'g') AS school_name,
         CASE WHEN cells[coalesce(nullif(list_position(h, 'numberofstaff'), 0), 3)] IS NULL OR lower(regexp_replace(cells[coalesce(nullif(list_position(h, 'numberofstaff'), 0), 3)], '^\s+|\s+$', '', 'g')) IN ('', 'null', 'na', 'n/a', 'nan') THEN NULL
       ELSE TRY_CAST(regexp_extract(replace(regexp_replace(cells[coalesce(nullif(list_position(h, 'numberofstaff'), 0), 3)], '^\s+|\s+$', '', 'g'), ',', ''), '^([0-9]+)(\.0)?$', 1) AS BIGINT) END AS headcount
  FROM body WHERE regexp_matches(regexp_replace(cells[coalesce(nullif(list_position(h, 'school_code'), 0), 1)], '^\s+|\s+$', '', 'g'), '^[0-9]+$')
)
SELECT book, row_num, school_code, school_name, headcount FROM shi
WHERE school_code NOT IN (SELECT regexp_replace(code, '^\s+|\s+$', '', 'g') FROM entity WHERE code IS NOT NULL)
