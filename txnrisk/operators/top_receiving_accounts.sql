-- uses: canonical
SELECT CAST(row_number() OVER (ORDER BY total_received DESC, total_amount_received DESC, account_id) AS INT) AS rank, *
FROM (SELECT dest_account_id AS account_id,
             CASE WHEN starts_with(dest_account_id, 'C') THEN 'CUSTOMER' ELSE 'MERCHANT' END AS account_type,
             CAST(count(*) AS BIGINT) AS total_received, CAST(count_if(is_fraud) AS BIGINT) AS fraud_received,
             CAST(count(DISTINCT orig_account_id) AS BIGINT) AS distinct_senders,
             CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount_received
      FROM canonical GROUP BY dest_account_id)
ORDER BY total_received DESC, total_amount_received DESC, account_id LIMIT 20
