-- uses: kept
SELECT total_rows, fraud_rows,
       CAST(CAST((2000000 * fraud_rows + greatest(total_rows, 1)) // (2 * greatest(total_rows, 1)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS sample_fraud_rate_pct
FROM (SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(is_fraud) AS BIGINT) AS fraud_rows FROM kept)
