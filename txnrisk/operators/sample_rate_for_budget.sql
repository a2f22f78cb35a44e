-- uses: canonical
SELECT fraud_rows, non_fraud_rows,
       CASE WHEN non_fraud_rows = 0 THEN 1.0 ELSE least(1.0, 850000.0 / non_fraud_rows) END AS rate
FROM (SELECT CAST(count_if(is_fraud) AS BIGINT) AS fraud_rows, CAST(count_if(NOT is_fraud) AS BIGINT) AS non_fraud_rows FROM canonical)
