-- uses: canonical
WITH sent AS (
  SELECT t.source_row_id, count(*) AS n, sum(e.amount) AS amount
  FROM canonical t JOIN canonical e ON e.orig_account_id = t.orig_account_id AND e.step BETWEEN t.step - 24 AND t.step - 1
  GROUP BY t.source_row_id
), received AS (
  SELECT t.source_row_id, count(*) AS n, sum(e.amount) AS amount
  FROM canonical t JOIN canonical e ON e.dest_account_id = t.orig_account_id AND e.step BETWEEN t.step - 24 AND t.step - 1
  GROUP BY t.source_row_id
), receiver_steps AS (
  SELECT dest_account_id, step, count(*) AS n, sum(amount) AS amount FROM canonical GROUP BY ALL
), receiver AS (
  SELECT t.dest_account_id, t.step, sum(e.n) AS n, sum(e.amount) AS amount
  FROM receiver_steps t JOIN receiver_steps e ON e.dest_account_id = t.dest_account_id AND e.step BETWEEN t.step - 24 AND t.step - 1
  GROUP BY ALL
)
SELECT c.source_row_id,
       coalesce(s.n, 0) AS sender_sent_rows, CAST(coalesce(s.amount, 0) AS DECIMAL(28,2)) AS sender_sent_amount,
       coalesce(r.n, 0) AS sender_received_rows, CAST(coalesce(r.amount, 0) AS DECIMAL(28,2)) AS sender_received_amount,
       CAST(coalesce(d.n, 0) AS BIGINT) AS receiver_received_rows,
       CAST(coalesce(d.amount, 0) AS DECIMAL(28,2)) AS receiver_received_amount,
       c.step = min(c.step) OVER (PARTITION BY c.orig_account_id, c.dest_account_id) AS first_contact,
       c.old_balance_orig > 0 AND c.new_balance_orig = 0 AS drains_sender, c.is_fraud
FROM canonical c LEFT JOIN sent s USING (source_row_id) LEFT JOIN received r USING (source_row_id)
LEFT JOIN receiver d ON d.dest_account_id = c.dest_account_id AND d.step = c.step
