-- Transaction accounts missing from the accounts table.
SELECT account_id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       CAST(sum(CASE WHEN amount IS NULL OR isnan(amount) THEN 0
                     ELSE CAST(round(amount * 100) AS BIGINT) END) / 100.0 AS DECIMAL(18,2)) AS total_amount
FROM bank_transactions
WHERE account_id NOT IN (SELECT id FROM bank_accounts)
GROUP BY account_id
