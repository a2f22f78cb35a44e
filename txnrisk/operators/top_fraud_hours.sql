-- uses: hourly
SELECT CAST(row_number() OVER (ORDER BY fraud_rate_pct DESC, step) AS INT) AS rank,
       step, total_transactions, fraud_transactions, fraud_rate_pct
FROM hourly ORDER BY fraud_rate_pct DESC, step LIMIT 10
