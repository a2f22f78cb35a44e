-- uses: canonical
WITH h AS (
  SELECT r.source_row_id, r.orig_account_id, r.step, r.amount, r.is_fraud, count(p.source_row_id) AS prior_count,
         sum(p.amount) AS prior_sum
  FROM canonical r JOIN canonical p ON p.orig_account_id = r.orig_account_id AND p.step < r.step
  GROUP BY ALL
), a AS (
  SELECT *, CAST(CAST((2 * CAST(prior_sum * 100 AS HUGEINT) + prior_count) // (2 * prior_count) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS prior_avg_amount
  FROM h WHERE prior_count >= 3
)
SELECT source_row_id, orig_account_id, step, amount, CAST(prior_count AS BIGINT) AS prior_count, prior_avg_amount,
       CAST(amount AS DOUBLE) / CAST(prior_avg_amount AS DOUBLE) AS ratio, is_fraud
FROM a WHERE prior_avg_amount > 0 AND amount >= 10 * prior_avg_amount
