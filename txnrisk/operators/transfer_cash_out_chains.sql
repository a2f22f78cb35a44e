-- uses: canonical
SELECT t.source_row_id AS transfer_row_id, c.source_row_id AS cash_out_row_id, t.dest_account_id AS mule_account_id,
       t.step AS transfer_step, c.step - t.step AS lag_steps, t.amount, t.is_fraud AND c.is_fraud AS both_fraud
FROM canonical t JOIN canonical c
  ON c.orig_account_id = t.dest_account_id AND c.amount = t.amount AND c.step - t.step BETWEEN 0 AND 0
WHERE t.type_name = 'TRANSFER' AND c.type_name = 'CASH_OUT'
