-- uses: canonical
WITH a AS (
  SELECT type_name, amount,
         sum(count(*)) OVER w AS n, sum(count_if(is_fraud)) OVER w AS h,
         sum(coalesce(sum(amount) FILTER (WHERE is_fraud), 0)) OVER w AS x
  FROM canonical GROUP BY type_name, amount
  WINDOW w AS (PARTITION BY type_name ORDER BY amount DESC)
), best AS (
  SELECT type_name, min(amount) FILTER (WHERE 100 * h >= 50 * n) AS min_amount FROM a GROUP BY type_name
), t AS (
  SELECT count_if(is_fraud) AS f, sum(amount) FILTER (WHERE is_fraud) AS fa FROM canonical
), r AS (
  SELECT b.type_name, b.min_amount, coalesce(a.n, 0) AS n, coalesce(a.h, 0) AS h, coalesce(a.x, 0) AS x, f, fa
  FROM best b LEFT JOIN a ON a.type_name = b.type_name AND a.amount = b.min_amount, t
)
SELECT type_name, min_amount, CAST(n AS BIGINT) AS rows_to_review, CAST(h AS BIGINT) AS hits,
       CASE WHEN n > 0 THEN CAST(CAST((2000000 * h + n) // (2 * n) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS precision_pct,
       CASE WHEN f > 0 THEN CAST(CAST((2000000 * h + f) // (2 * f) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS case_recall_pct,
       CASE WHEN fa > 0 THEN CAST(CAST((2000000 * CAST(x * 100 AS HUGEINT) + CAST(fa * 100 AS HUGEINT)) // (2 * CAST(fa * 100 AS HUGEINT)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS dollar_recall_pct
FROM r
