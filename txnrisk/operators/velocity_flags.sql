-- uses: velocity
SELECT account_id, fraud_transactions > 0 AS has_fraud, active_step_span > 0 AS rate_applicable,
       CASE WHEN active_step_span > 0 THEN avg_transactions_per_step END AS transactions_per_step,
       active_step_span = 0 AND total_transactions = 1 AS is_single_transaction
FROM velocity
