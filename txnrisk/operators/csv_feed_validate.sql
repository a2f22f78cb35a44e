-- Valid lines of accepted CSV exports, typed by position.
WITH files AS (
  SELECT file_id, string_split_regex(content, '\r?\n') AS lines,
         row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) = 1 AS first_delivery
  FROM csv_export
), split AS (
  SELECT file_id, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS line_no
  FROM files
  WHERE first_delivery
    AND lines[1] = 'step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud'
), fields AS (
  SELECT file_id, line_no, line, regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)') AS marked
  FROM split WHERE line_no > 1 AND line <> ''
), texts AS (
  SELECT file_id, line_no, list_transform(marked, lambda f: regexp_replace(substr(f, 2), '^"(.*)"$', '\1', 's')) AS f
  FROM fields WHERE len(marked) = 11 AND array_to_string(marked, '') = ',' || line
), typed AS (
  SELECT file_id, CAST(line_no AS INTEGER) AS line_no,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS step, f[2] AS type_name,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[3] AS DECIMAL(18,2)) END AS amount,
         f[4] AS orig_account_id,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[5] AS DECIMAL(18,2)) END AS old_balance_orig,
         CASE WHEN regexp_full_match(f[6], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[6] AS DECIMAL(18,2)) END AS new_balance_orig,
         f[7] AS dest_account_id,
         CASE WHEN regexp_full_match(f[8], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[8] AS DECIMAL(18,2)) END AS old_balance_dest,
         CASE WHEN regexp_full_match(f[9], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[9] AS DECIMAL(18,2)) END AS new_balance_dest,
         CASE WHEN regexp_full_match(f[10], '[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS fraud,
         CASE WHEN regexp_full_match(f[11], '[0-9]+') THEN TRY_CAST(f[11] AS INTEGER) END AS flagged
  FROM texts
)
SELECT * EXCLUDE (fraud, flagged), fraud = 1 AS is_fraud, flagged = 1 AS is_flagged_fraud
FROM typed
WHERE step >= 1 AND type_name IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT') AND amount >= 0
  AND length(orig_account_id) BETWEEN 1 AND 20 AND orig_account_id[1] IN ('C', 'M')
  AND length(dest_account_id) BETWEEN 1 AND 20 AND dest_account_id[1] IN ('C', 'M')
  AND old_balance_orig IS NOT NULL AND new_balance_orig IS NOT NULL
  AND old_balance_dest IS NOT NULL AND new_balance_dest IS NOT NULL
  AND fraud IN (0, 1) AND flagged IN (0, 1)
