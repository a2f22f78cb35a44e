-- Canonical transactions: valid rows of accepted files (exact header, first delivery of the name).
WITH files AS (
  SELECT file_id,
         header = 'step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud' AS header_ok,
         row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) = 1 AS first_delivery
  FROM feed_file
)
SELECT r.row_no AS source_row_id, r.step, r.type AS type_name, r.amount,
       r.nameOrig AS orig_account_id, r.oldbalanceOrg AS old_balance_orig, r.newbalanceOrig AS new_balance_orig,
       r.nameDest AS dest_account_id, r.oldbalanceDest AS old_balance_dest, r.newbalanceDest AS new_balance_dest,
       r.isFraud = 1 AS is_fraud, r.isFlaggedFraud = 1 AS is_flagged_fraud, r.file_id
FROM txn_raw r JOIN files f ON r.file_id = f.file_id
WHERE f.header_ok AND f.first_delivery
  AND r.step >= 1
  AND r.type IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT')
  AND r.amount >= 0
  AND length(r.nameOrig) BETWEEN 1 AND 20 AND (starts_with(r.nameOrig, 'C') OR starts_with(r.nameOrig, 'M'))
  AND length(r.nameDest) BETWEEN 1 AND 20 AND (starts_with(r.nameDest, 'C') OR starts_with(r.nameDest, 'M'))
  AND r.oldbalanceOrg IS NOT NULL AND r.newbalanceOrig IS NOT NULL
  AND r.oldbalanceDest IS NOT NULL AND r.newbalanceDest IS NOT NULL
  AND r.isFraud IN (0, 1) AND r.isFlaggedFraud IN (0, 1)
