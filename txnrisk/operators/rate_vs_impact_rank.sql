-- uses: segments
SELECT type_name, amount_bucket, fraud_rate_pct, fraud_amount,
       CAST(rank() OVER (ORDER BY fraud_rate_pct DESC) AS INT) AS rate_rank,
       CAST(rank() OVER (ORDER BY coalesce(fraud_amount, 0) DESC) AS INT) AS impact_rank,
       CAST(rank() OVER (ORDER BY coalesce(fraud_amount, 0) DESC) - rank() OVER (ORDER BY fraud_rate_pct DESC) AS INT) AS rank_gap
FROM segments
