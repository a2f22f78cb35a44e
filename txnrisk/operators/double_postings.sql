-- uses: canonical
SELECT ids[1] AS first_row_id, ids[2:] AS repeat_row_ids, copies, step, type_name, orig_account_id, dest_account_id, amount,
       CAST((copies - 1) * amount AS DECIMAL(28,2)) AS excess_amount, is_fraud
FROM (SELECT * EXCLUDE (source_row_id, file_id), list(source_row_id ORDER BY source_row_id) AS ids, count(*) AS copies
      FROM (SELECT * REPLACE (0 AS file_id) FROM canonical) GROUP BY ALL)
WHERE copies > 1
