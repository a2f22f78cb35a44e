-- uses: hourly
SELECT CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
       CAST(sum(fraud_transactions) AS BIGINT) AS total_fraud_transactions,
       CAST(CAST((2000000 * coalesce(sum(fraud_transactions), 0) + greatest(coalesce(sum(total_transactions), 0), 1))
            // (2 * greatest(coalesce(sum(total_transactions), 0), 1)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS overall_fraud_rate_pct,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(coalesce(sum(fraud_amount), 0) AS DECIMAL(28,2)) AS total_fraud_amount,
       CAST(sum(flagged_fraud_count) AS BIGINT) AS total_flagged_fraud_count,
       CAST(sum(false_positive_flags) AS BIGINT) AS total_false_positive_flags,
       CAST(sum(missed_fraud_count) AS BIGINT) AS total_missed_fraud_count,
       min(step) AS step_range_min, max(step) AS step_range_max
FROM hourly
