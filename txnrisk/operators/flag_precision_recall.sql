-- uses: canonical
SELECT tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
       CASE WHEN tp + fp > 0 THEN CAST(CAST((2000000 * tp + tp + fp) // (2 * (tp + fp)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS precision_pct,
       CASE WHEN tp + fn > 0 THEN CAST(CAST((2000000 * tp + tp + fn) // (2 * (tp + fn)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS recall_pct
FROM (SELECT CAST(count_if(is_flagged_fraud AND is_fraud) AS BIGINT) AS tp,
             CAST(count_if(is_flagged_fraud AND NOT is_fraud) AS BIGINT) AS fp,
             CAST(count_if(NOT is_flagged_fraud AND is_fraud) AS BIGINT) AS fn,
             CAST(count_if(NOT is_flagged_fraud AND NOT is_fraud) AS BIGINT) AS tn
      FROM canonical)
