-- uses: segments
SELECT *, CAST(fraud_rate_pct - previous_rate_pct AS DECIMAL(18,4)) AS change_pct_points,
       CASE WHEN fraud_rate_pct > previous_rate_pct THEN 'up' WHEN fraud_rate_pct < previous_rate_pct THEN 'down'
            WHEN fraud_rate_pct = previous_rate_pct THEN 'flat' END AS direction
FROM (SELECT type_name, amount_bucket, amount_bucket_sort_order, fraud_rate_pct,
             lag(fraud_rate_pct) OVER (PARTITION BY type_name ORDER BY amount_bucket_sort_order) AS previous_rate_pct
      FROM segments)
