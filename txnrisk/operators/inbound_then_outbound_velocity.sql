-- uses: canonical
WITH inbound AS (
  SELECT source_row_id, dest_account_id AS account_id, step, amount FROM canonical WHERE type_name = 'TRANSFER'
), outbound AS (
  SELECT source_row_id, orig_account_id AS account_id, step, amount FROM canonical WHERE type_name = 'CASH_OUT'
), pairs AS (
  SELECT i.account_id, i.source_row_id AS in_id, o.source_row_id AS out_id, o.step - i.step AS lag
  FROM inbound i JOIN outbound o ON o.account_id = i.account_id AND o.step - i.step BETWEEN 0 AND 24
), received AS (
  SELECT account_id, count(*) AS inbound_transfers, CAST(sum(amount) AS DECIMAL(28,2)) AS inbound_amount
  FROM inbound WHERE source_row_id IN (SELECT in_id FROM pairs) GROUP BY account_id
), cashed AS (
  SELECT account_id, count(*) AS cash_outs, CAST(sum(amount) AS DECIMAL(28,2)) AS cash_out_amount
  FROM outbound WHERE source_row_id IN (SELECT out_id FROM pairs) GROUP BY account_id
)
SELECT row_number() OVER (ORDER BY least(inbound_amount, cash_out_amount) DESC, account_id) AS rank, account_id,
       inbound_transfers, inbound_amount, cash_outs, cash_out_amount, least(inbound_amount, cash_out_amount) AS passed_amount,
       shortest_lag_steps
FROM received JOIN cashed USING (account_id)
JOIN (SELECT account_id, min(lag) AS shortest_lag_steps FROM pairs GROUP BY account_id) USING (account_id)
