-- uses: kept_accounts
SELECT * FROM kept_accounts
