-- First and last clean transaction date per account and days from the first to U.
WITH acc AS (SELECT id AS account_id, balance, update_date FROM bank_accounts),
clean AS (
  SELECT t.account_id, t.date, a.balance, a.update_date,
         CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0
              ELSE CAST(round(t.amount * 100) AS BIGINT) END AS c
  FROM bank_transactions t JOIN acc a ON t.account_id = a.account_id
  WHERE t.date IS NOT NULL AND t.date <= a.update_date)
SELECT account_id, update_date, min(date) AS first_date, max(date) AS last_date,
       CAST(update_date - min(date) AS INTEGER) AS history_days
FROM clean GROUP BY account_id, update_date
