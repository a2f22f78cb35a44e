-- uses: canonical
SELECT DISTINCT id AS account_id, CASE WHEN starts_with(id, 'C') THEN 'CUSTOMER' ELSE 'MERCHANT' END AS account_type
FROM (SELECT orig_account_id AS id FROM canonical UNION ALL SELECT dest_account_id FROM canonical)
