-- uses: kept
SELECT type_name, amount_bucket, sample_rows, sample_fraud,
       sample_fraud + (sample_rows - sample_fraud) / (850000 / 6354407.0) AS estimated_rows,
       100.0 * sample_fraud / (sample_fraud + (sample_rows - sample_fraud) / (850000 / 6354407.0)) AS corrected_rate_pct
FROM (SELECT type_name,
             CASE WHEN amount < 1000 THEN '0-1K' WHEN amount < 10000 THEN '1K-10K' WHEN amount < 100000 THEN '10K-100K'
                  WHEN amount < 1000000 THEN '100K-1M' ELSE '1M+' END AS amount_bucket,
             CAST(count(*) AS BIGINT) AS sample_rows, CAST(count_if(is_fraud) AS BIGINT) AS sample_fraud
      FROM kept GROUP BY ALL)
