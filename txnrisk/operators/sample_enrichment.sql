-- uses: canonical, kept
SELECT full_rows, full_fraud, sample_rows, sample_fraud,
       CAST(CAST((2000000 * full_fraud + greatest(full_rows, 1)) // (2 * greatest(full_rows, 1)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS full_rate_pct,
       CAST(CAST((2000000 * sample_fraud + greatest(sample_rows, 1)) // (2 * greatest(sample_rows, 1)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS sample_rate_pct,
       CASE WHEN full_fraud > 0 AND sample_rows > 0 THEN
         CAST((200 * CAST(sample_fraud AS HUGEINT) * full_rows + CAST(sample_rows AS HUGEINT) * full_fraud) // (2 * CAST(sample_rows AS HUGEINT) * full_fraud) AS DOUBLE) / 100 END AS enrichment,
       sample_fraud = full_fraud AS all_fraud_kept
FROM (SELECT CAST(count(*) AS BIGINT) AS full_rows, CAST(count_if(is_fraud) AS BIGINT) AS full_fraud FROM canonical),
     (SELECT CAST(count(*) AS BIGINT) AS sample_rows, CAST(count_if(is_fraud) AS BIGINT) AS sample_fraud FROM kept)
