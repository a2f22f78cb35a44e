-- Every feed row that is not canonical, with the first rule it breaks.
WITH files AS (
  SELECT file_id,
         header = 'step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud' AS header_ok,
         row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) = 1 AS first_delivery
  FROM feed_file
), classified AS (
  SELECT r.row_no, r.file_id,
    CASE
      WHEN f.file_id IS NULL OR NOT f.header_ok THEN 'file_header'
      WHEN NOT f.first_delivery THEN 'repeat_delivery'
      WHEN coalesce(r.step >= 1, false) = false THEN 'step'
      WHEN coalesce(r.type IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT'), false) = false THEN 'type'
      WHEN coalesce(r.amount >= 0, false) = false THEN 'amount'
      WHEN coalesce(length(r.nameOrig) BETWEEN 1 AND 20 AND (starts_with(r.nameOrig, 'C') OR starts_with(r.nameOrig, 'M')), false) = false THEN 'orig_account'
      WHEN coalesce(length(r.nameDest) BETWEEN 1 AND 20 AND (starts_with(r.nameDest, 'C') OR starts_with(r.nameDest, 'M')), false) = false THEN 'dest_account'
      WHEN r.oldbalanceOrg IS NULL OR r.newbalanceOrig IS NULL OR r.oldbalanceDest IS NULL OR r.newbalanceDest IS NULL THEN 'balance'
      WHEN coalesce(r.isFraud IN (0, 1), false) = false THEN 'is_fraud'
      WHEN coalesce(r.isFlaggedFraud IN (0, 1), false) = false THEN 'is_flagged_fraud'
    END AS reason
  FROM txn_raw r LEFT JOIN files f ON r.file_id = f.file_id
)
SELECT row_no, file_id, reason FROM classified WHERE reason IS NOT NULL
