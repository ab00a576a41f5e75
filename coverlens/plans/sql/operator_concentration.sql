-- operator_concentration: reference result in DuckDB SQL over the exports registered as views.
WITH dm AS (SELECT DISTINCT * FROM marks)
, x AS (SELECT operator, count(*) AS submissions FROM dm WHERE operator IS NOT NULL GROUP BY operator),
r AS (SELECT *, submissions / sum(submissions) OVER () AS share,
             row_number() OVER (ORDER BY submissions DESC, operator)::INTEGER AS rank FROM x)
SELECT operator, submissions, share, rank FROM r WHERE rank <= 20
