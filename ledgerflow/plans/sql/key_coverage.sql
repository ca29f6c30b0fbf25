-- Account ids of both tables compared.
WITH t AS (SELECT account_id, count(*) AS n FROM bank_transactions GROUP BY account_id),
k AS (SELECT t.*, t.account_id IN (SELECT id FROM bank_accounts) AS known FROM t)
SELECT (SELECT count(*) FROM bank_accounts) AS account_rows,
       count(*) AS transaction_accounts,
       count(*) FILTER (WHERE known) AS covered_accounts,
       (SELECT count(*) FROM bank_accounts) - count(*) FILTER (WHERE known) AS accounts_without_transactions,
       count(*) FILTER (WHERE NOT known) AS orphan_accounts,
       coalesce(sum(n) FILTER (WHERE NOT known), 0) AS orphan_rows
FROM k
