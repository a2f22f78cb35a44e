-- uses: canonical
SELECT type_name, total_transactions, orig_mismatch_rows, dest_mismatch_rows, drained_rows, drained_fraud_rows,
       CASE WHEN drained_rows > 0 THEN CAST(CAST((2000000 * drained_fraud_rows + drained_rows) // (2 * drained_rows) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS drained_fraud_rate_pct,
       CASE WHEN total_transactions - drained_rows > 0 THEN CAST(CAST((2000000 * (fraud - drained_fraud_rows) + total_transactions - drained_rows)
            // (2 * (total_transactions - drained_rows)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS other_fraud_rate_pct
FROM (SELECT type_name, CAST(count(*) AS BIGINT) AS total_transactions,
             CAST(count_if(old_balance_orig - CASE WHEN type_name = 'CASH_IN' THEN -amount ELSE amount END <> new_balance_orig) AS BIGINT) AS orig_mismatch_rows,
             CAST(count_if(old_balance_dest + CASE WHEN type_name = 'CASH_IN' THEN -amount ELSE amount END <> new_balance_dest) AS BIGINT) AS dest_mismatch_rows,
             CAST(count_if(old_balance_orig > 0 AND new_balance_orig = 0) AS BIGINT) AS drained_rows,
             CAST(count_if(old_balance_orig > 0 AND new_balance_orig = 0 AND is_fraud) AS BIGINT) AS drained_fraud_rows,
             count_if(is_fraud) AS fraud
      FROM canonical GROUP BY type_name)
