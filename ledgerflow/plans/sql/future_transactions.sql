-- Accounts with transactions dated after their own update date.
SELECT a.id AS account_id, count(*) AS n_rows, min(t.date) AS first_future_date,
       max(t.date) AS last_future_date,
       CAST(sum(CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0
                     ELSE CAST(round(t.amount * 100) AS BIGINT) END) / 100.0 AS DECIMAL(18,2)) AS total_amount
FROM bank_transactions t JOIN bank_accounts a ON t.account_id = a.id
WHERE t.date > a.update_date
GROUP BY a.id
