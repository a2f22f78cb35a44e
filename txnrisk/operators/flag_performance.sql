-- uses: canonical
SELECT *, CAST(CAST((20000 * missed_fraud + greatest(total_actual_fraud, 1)) // (2 * greatest(total_actual_fraud, 1)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS pct_fraud_missed_by_rule
FROM (SELECT CAST(count_if(is_flagged_fraud) AS BIGINT) AS total_flagged,
             CAST(count_if(is_flagged_fraud AND NOT is_fraud) AS BIGINT) AS false_positives,
             CAST(count_if(is_fraud AND NOT is_flagged_fraud) AS BIGINT) AS missed_fraud,
             CAST(count_if(is_fraud) AS BIGINT) AS total_actual_fraud
      FROM canonical)
