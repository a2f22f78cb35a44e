-- uses: canonical
SELECT CAST(row_number() OVER (ORDER BY first_pos) AS BIGINT) AS account_key, account_id,
       CASE WHEN starts_with(account_id, 'C') THEN 'CUSTOMER' ELSE 'MERCHANT' END AS account_type
FROM (SELECT account_id, min(pos) AS first_pos
      FROM (SELECT orig_account_id AS account_id, 2 * source_row_id AS pos FROM canonical
            UNION ALL SELECT dest_account_id, 2 * source_row_id + 1 FROM canonical)
      GROUP BY account_id)
