-- uses: velocity
SELECT CAST(row_number() OVER (ORDER BY fraud_transactions DESC, total_amount_sent DESC, account_id) AS INT) AS rank,
       account_id, account_type, total_transactions, fraud_transactions, distinct_counterparties,
       total_amount_sent, active_step_span, avg_transactions_per_step
FROM velocity WHERE fraud_transactions > 0
ORDER BY fraud_transactions DESC, total_amount_sent DESC, account_id LIMIT 10
