-- uses: kept, kept_accounts
SELECT CAST(row_number() OVER (ORDER BY k.source_row_id) AS BIGINT) AS transaction_key, k.step,
       CAST(CASE k.type_name WHEN 'PAYMENT' THEN 1 WHEN 'TRANSFER' THEN 2 WHEN 'CASH_OUT' THEN 3 WHEN 'CASH_IN' THEN 4 ELSE 5 END AS SMALLINT) AS transaction_type_key,
       k.amount, o.account_key AS orig_account_key, k.old_balance_orig, k.new_balance_orig,
       d.account_key AS dest_account_key, k.old_balance_dest, k.new_balance_dest, k.is_fraud, k.is_flagged_fraud
FROM kept k JOIN kept_accounts o ON o.account_id = k.orig_account_id JOIN kept_accounts d ON d.account_id = k.dest_account_id
