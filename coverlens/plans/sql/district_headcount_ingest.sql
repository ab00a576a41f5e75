-- district_headcount_ingest: reference result in DuckDB SQL over the exports registered as views.
WITH sh AS (SELECT DISTINCT ON (book, sheet, row_num) * FROM sheet_rows WHERE book = 'district_headcount.xlsx' AND sheet = 'District totals'),
hdr AS (SELECT book, sheet, list_transform(cells, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS h FROM sh WHERE row_num = 1),
body AS (SELECT sh.*, hdr.h FROM sh LEFT JOIN hdr USING (book, sheet) WHERE sh.row_num <> 1),
dhi AS (
  SELECT row_num, regexp_replace(cells[coalesce(nullif(list_position(h, 'district_code'), 0), 1)], '^\s+|\s+$', '', 'g') AS district_code, CASE WHEN cells[coalesce(nullif(list_position(h, 'number of teachers'), 0), 2)] IS NULL OR lower(regexp_replace(cells[coalesce(nullif(list_position(h, 'number of teachers'), 0), 2)], '^\s+|\s+$', '', 'g')) IN ('', 'null', 'na', 'n/a', 'nan') THEN NULL
       ELSE TRY_CAST(regexp_extract(replace(regexp_replace(cells[coalesce(nullif(list_position(h, 'number of teachers'), 0), 2)], '^\s+|\s+$', '', 'g'), ',', ''), '^([0-9]+)(\.0)?$', 1) AS BIGINT) END AS headcount
  FROM body WHERE regexp_matches(regexp_replace(cells[coalesce(nullif(list_position(h, 'district_code'), 0), 1)], '^\s+|\s+$', '', 'g'), '^[0-9]+$')
)
SELECT * FROM dhi
