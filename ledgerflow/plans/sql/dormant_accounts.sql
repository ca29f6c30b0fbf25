-- Accounts whose newest clean transaction is at least 30 days before U.
WITH acc AS (SELECT id AS account_id, balance, update_date FROM bank_accounts),
clean AS (
  SELECT t.account_id, t.date, a.balance, a.update_date,
         CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0
              ELSE CAST(round(t.amount * 100) AS BIGINT) END AS c
  FROM bank_transactions t JOIN acc a ON t.account_id = a.account_id
  WHERE t.date IS NOT NULL AND t.date <= a.update_date),
h AS (SELECT account_id, max(date) AS last_date, CAST(update_date - max(date) AS INTEGER) AS gap
      FROM clean GROUP BY account_id, update_date)
SELECT account_id, last_date, gap AS days_since_last, CAST(floor(gap / 30) AS INTEGER) AS empty_newest_periods
FROM h WHERE gap >= 30
