-- uses: velocity
SELECT account_id, account_type, total_amount_sent, first_step FROM velocity
WHERE fraud_transactions >= 1 AND total_transactions = 1 AND distinct_counterparties = 1
  AND active_step_span = 0 AND max_amount_sent >= 1000000
