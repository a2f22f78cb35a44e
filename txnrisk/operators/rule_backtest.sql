-- uses: canonical
WITH hits AS (
  SELECT r.rule_id, count(c.source_row_id) AS n, coalesce(count_if(c.is_fraud), 0) AS h,
         coalesce(sum(c.amount) FILTER (WHERE c.is_fraud), 0) AS a
  FROM rule_catalog r LEFT JOIN canonical c
    ON (r.type_name IS NULL OR r.type_name = c.type_name)
   AND (r.min_amount IS NULL OR c.amount >= r.min_amount)
   AND (r.max_amount IS NULL OR c.amount < r.max_amount)
  GROUP BY r.rule_id
), tot AS (
  SELECT count_if(is_fraud) AS f, sum(amount) FILTER (WHERE is_fraud) AS fa FROM canonical
)
SELECT rule_id, CAST(n AS BIGINT) AS rows_to_review, CAST(h AS BIGINT) AS hits,
       CASE WHEN n > 0 THEN CAST(CAST((2000000 * h + n) // (2 * n) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS precision_pct,
       CASE WHEN f > 0 THEN CAST(CAST((2000000 * h + f) // (2 * f) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS case_recall_pct,
       CASE WHEN f > 0 THEN CAST(CAST((2000000 * CAST(a * 100 AS HUGEINT) + CAST(fa * 100 AS HUGEINT)) // (2 * CAST(fa * 100 AS HUGEINT)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS dollar_recall_pct
FROM hits, tot
