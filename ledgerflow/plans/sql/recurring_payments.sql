-- Runs of three or more months that each hold a payment of one amount.
WITH months AS (
    SELECT a.id AS account_id, a.update_date, CAST(ROUND(t.amount * 100) AS BIGINT) AS cents,
           date_trunc('month', t.date) AS month, MIN(t.date) AS first_date, MAX(t.date) AS last_date, COUNT(*) AS n
    FROM bank_transactions t JOIN bank_accounts a ON t.account_id = a.id
    WHERE t.date <= a.update_date AND t.amount IS NOT NULL AND NOT isnan(t.amount) AND ROUND(t.amount * 100) <> 0
    GROUP BY 1, 2, 3, 4
), runs AS (
    SELECT *, date_diff('month', DATE '2000-01-01', month)
              - ROW_NUMBER() OVER (PARTITION BY account_id, cents ORDER BY month) AS run
    FROM months
)
SELECT account_id, CAST(cents / 100.0 AS DECIMAL(18, 2)) AS amount, MIN(first_date) AS first_date,
       MAX(last_date) AS last_date, CAST(COUNT(*) AS INTEGER) AS n_months, CAST(SUM(n) AS BIGINT) AS n_payments,
       date_diff('month', MAX(last_date), MAX(update_date)) <= 1 AS ongoing
FROM runs GROUP BY account_id, cents, run HAVING COUNT(*) >= 3
