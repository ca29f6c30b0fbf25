-- All rows of the busiest account on the first ledger day.
SELECT account_id, date, amount FROM bank_transactions
WHERE account_id = 99999000001 AND date = DATE '2024-01-02'
