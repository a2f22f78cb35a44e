-- uses: segments
SELECT CAST(row_number() OVER (ORDER BY fraud_rate_pct DESC, type_name, amount_bucket_sort_order) AS INT) AS rank, *
FROM segments
