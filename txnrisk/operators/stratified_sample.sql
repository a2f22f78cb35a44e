-- uses: kept
SELECT source_row_id, step, type_name, amount, orig_account_id, old_balance_orig, new_balance_orig,
       dest_account_id, old_balance_dest, new_balance_dest, is_fraud, is_flagged_fraud
FROM kept
