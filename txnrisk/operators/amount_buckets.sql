-- uses: canonical
SELECT source_row_id,
       CASE WHEN amount < 1000 THEN '0-1K' WHEN amount < 10000 THEN '1K-10K' WHEN amount < 100000 THEN '10K-100K'
            WHEN amount < 1000000 THEN '100K-1M' ELSE '1M+' END AS amount_bucket,
       CASE WHEN amount < 1000 THEN 1 WHEN amount < 10000 THEN 2 WHEN amount < 100000 THEN 3
            WHEN amount < 1000000 THEN 4 ELSE 5 END AS amount_bucket_sort_order
FROM canonical
