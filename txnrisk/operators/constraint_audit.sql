-- Violations per schema rule over every raw row; only not_null counts nulls.
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT
    count_if(step IS NULL OR type IS NULL OR amount IS NULL OR nameOrig IS NULL OR oldbalanceOrg IS NULL OR newbalanceOrig IS NULL
             OR nameDest IS NULL OR oldbalanceDest IS NULL OR newbalanceDest IS NULL OR isFraud IS NULL OR isFlaggedFraud IS NULL) AS not_null,
    count_if(step <= 0) AS step_positive,
    count_if(amount < 0) AS amount_nonneg,
    count_if(type NOT IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT')) AS type_domain,
    count_if(NOT (starts_with(nameOrig, 'C') OR starts_with(nameOrig, 'M')) OR NOT (starts_with(nameDest, 'C') OR starts_with(nameDest, 'M'))) AS id_prefix,
    count_if(length(nameOrig) > 20 OR length(nameDest) > 20) AS id_length,
    count_if(isFraud NOT IN (0, 1) OR isFlaggedFraud NOT IN (0, 1)) AS label_domain
  FROM txn_raw
) UNPIVOT (violations FOR rule IN (not_null, step_positive, amount_nonneg, type_domain, id_prefix, id_length, label_domain))
