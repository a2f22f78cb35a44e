-- uses: canonical
WITH asked AS (
  SELECT DISTINCT regexp_replace(account_id, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+$', '', 'g') AS account_id
  FROM lookup_request
), sides AS (
  SELECT *, orig_account_id AS account_id, 'sent' AS role, dest_account_id AS counterparty_id, old_balance_orig AS balance_before, new_balance_orig AS balance_after FROM canonical
  UNION ALL
  SELECT *, dest_account_id, 'received', orig_account_id, old_balance_dest, new_balance_dest FROM canonical
)
SELECT account_id, row_number() OVER w AS position, source_row_id, role, step, type_name, counterparty_id, amount, balance_before, balance_after,
       CAST(balance_before - lag(balance_after) OVER w AS DECIMAL(28,2)) AS balance_gap, is_fraud
FROM sides JOIN asked USING (account_id)
WINDOW w AS (PARTITION BY account_id ORDER BY step, source_row_id, role DESC)
