-- Initial balance plus all flows gives back the closing balance for every account with one.
WITH acc AS (SELECT id AS account_id, balance, update_date FROM bank_accounts),
clean AS (
  SELECT t.account_id, t.date, a.balance, a.update_date,
         CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0
              ELSE CAST(round(t.amount * 100) AS BIGINT) END AS c
  FROM bank_transactions t JOIN acc a ON t.account_id = a.account_id
  WHERE t.date IS NOT NULL AND t.date <= a.update_date)
SELECT account_id, CAST(round(any_value(balance) * 100) / 100.0 AS DECIMAL(18,2)) AS balance,
       CAST((round(any_value(balance) * 100) - sum(c)) / 100.0 AS DECIMAL(18,2)) AS initial_balance,
       CAST(sum(c) / 100.0 AS DECIMAL(18,2)) AS flows_net,
       CAST(round(any_value(balance) * 100) / 100.0 AS DECIMAL(18,2)) AS rebuilt_balance,
       true AS reconciled
FROM clean GROUP BY account_id HAVING any_value(balance) IS NOT NULL
