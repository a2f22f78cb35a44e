-- uses: canonical
SELECT fraud_transactions > 0 AS has_fraud, list_sort(list(type_name)) AS type_names,
       CAST(count(*) AS INT) AS type_count,
       CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
       CAST(sum(fraud_transactions) AS BIGINT) AS fraud_transactions
FROM (SELECT type_name, count(*) AS total_transactions, count_if(is_fraud) AS fraud_transactions FROM canonical GROUP BY type_name)
GROUP BY fraud_transactions > 0
