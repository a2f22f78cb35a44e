-- uses: canonical
SELECT c.source_row_id, c.orig_account_id AS account_id, c.step, c.amount AS cash_out_amount,
       CAST(count(*) AS BIGINT) AS inbound_transfers, CAST(sum(t.amount) AS DECIMAL(28,2)) AS inbound_amount, c.is_fraud
FROM canonical c JOIN canonical t
  ON t.type_name = 'TRANSFER' AND t.dest_account_id = c.orig_account_id AND t.step BETWEEN c.step - 24 AND c.step
WHERE c.type_name = 'CASH_OUT'
GROUP BY c.source_row_id, c.orig_account_id, c.step, c.amount, c.is_fraud
HAVING count(*) >= 2
