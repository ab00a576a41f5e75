-- district_coverage_history: reference result in DuckDB SQL over the exports registered as views.
WITH h AS (
  SELECT run_date, lower(trim(province)) AS province, lower(trim(district)) AS district,
         sum(registered)::BIGINT AS registered, sum(headcount)::BIGINT AS headcount
  FROM registration_snapshots GROUP BY ALL
), c AS (SELECT *, registered / nullif(headcount, 0) AS coverage FROM h)
SELECT c.run_date, c.province, c.district, c.registered, c.headcount, c.coverage, b.run_date AS previous_date,
  c.registered - b.registered AS new_registered, c.coverage - b.coverage AS coverage_change
FROM c LEFT JOIN c b ON b.province IS NOT DISTINCT FROM c.province AND b.district IS NOT DISTINCT FROM c.district
  AND b.run_date = (SELECT max(x.run_date) FROM h x WHERE x.province IS NOT DISTINCT FROM c.province
                    AND x.district IS NOT DISTINCT FROM c.district AND x.run_date < c.run_date)
