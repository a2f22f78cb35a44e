-- uses: hourly
SELECT step, total_transactions, CAST(fraud_rate_pct AS DOUBLE) AS fraud_rate FROM hourly
