-- The first five transaction rows by account, date and amount; NaN after numbers, nulls last.
SELECT CAST(row_number() OVER (ORDER BY account_id NULLS LAST, date NULLS LAST, amount NULLS LAST) AS INTEGER)
         AS row_number, account_id, date, amount
FROM bank_transactions
ORDER BY account_id NULLS LAST, date NULLS LAST, amount NULLS LAST
LIMIT 5
