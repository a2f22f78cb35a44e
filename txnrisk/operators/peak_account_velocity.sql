-- uses: canonical
WITH starts AS (
  SELECT orig_account_id AS account_id, step, sum(count(*)) OVER (PARTITION BY orig_account_id ORDER BY step RANGE BETWEEN CURRENT ROW AND 23 FOLLOWING) AS n
  FROM canonical GROUP BY orig_account_id, step
), peaks AS (
  SELECT account_id, arg_min(step, (-n, step)) AS peak_start_step FROM starts GROUP BY account_id
)
SELECT p.account_id, p.peak_start_step, count(*) AS peak_transactions, count(DISTINCT c.dest_account_id) AS peak_counterparties,
       CAST(sum(c.amount) AS DECIMAL(28,2)) AS peak_amount
FROM peaks p JOIN canonical c ON c.orig_account_id = p.account_id AND c.step BETWEEN p.peak_start_step AND p.peak_start_step + 23
GROUP BY ALL
