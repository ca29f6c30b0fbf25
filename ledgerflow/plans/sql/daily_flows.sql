-- Clean money in and out per account and day.
WITH acc AS (SELECT id AS account_id, balance, update_date FROM bank_accounts),
clean AS (
  SELECT t.account_id, t.date, a.balance, a.update_date,
         CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0
              ELSE CAST(round(t.amount * 100) AS BIGINT) END AS c
  FROM bank_transactions t JOIN acc a ON t.account_id = a.account_id
  WHERE t.date IS NOT NULL AND t.date <= a.update_date)
SELECT account_id, date,
       CAST(sum(CASE WHEN c > 0 THEN c ELSE 0 END) / 100.0 AS DECIMAL(18,2)) AS inflow,
       CAST(sum(CASE WHEN c < 0 THEN c ELSE 0 END) / 100.0 AS DECIMAL(18,2)) AS outflow,
       count(*) AS n_transactions
FROM clean GROUP BY account_id, date
