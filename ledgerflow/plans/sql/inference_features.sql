-- The 13 features per account: six newest periods of flows and the balance before them.
WITH acc AS (SELECT id AS account_id, balance, update_date FROM bank_accounts),
clean AS (
  SELECT t.account_id, t.date, a.balance, a.update_date,
         CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0
              ELSE CAST(round(t.amount * 100) AS BIGINT) END AS c
  FROM bank_transactions t JOIN acc a ON t.account_id = a.account_id
  WHERE t.date IS NOT NULL AND t.date <= a.update_date),
aged AS (SELECT *, CAST(floor((update_date - date) / 30.0) AS INTEGER) AS age FROM clean),
b AS (SELECT 0 AS base)
SELECT account_id
  , coalesce(sum(CASE WHEN age = b.base + 5 AND c > 0 THEN c END), 0) / 100.0 AS inflow_1
  , coalesce(sum(CASE WHEN age = b.base + 4 AND c > 0 THEN c END), 0) / 100.0 AS inflow_2
  , coalesce(sum(CASE WHEN age = b.base + 3 AND c > 0 THEN c END), 0) / 100.0 AS inflow_3
  , coalesce(sum(CASE WHEN age = b.base + 2 AND c > 0 THEN c END), 0) / 100.0 AS inflow_4
  , coalesce(sum(CASE WHEN age = b.base + 1 AND c > 0 THEN c END), 0) / 100.0 AS inflow_5
  , coalesce(sum(CASE WHEN age = b.base + 0 AND c > 0 THEN c END), 0) / 100.0 AS inflow_6
  , coalesce(sum(CASE WHEN age = b.base + 5 AND c < 0 THEN c END), 0) / 100.0 AS outflow_1
  , coalesce(sum(CASE WHEN age = b.base + 4 AND c < 0 THEN c END), 0) / 100.0 AS outflow_2
  , coalesce(sum(CASE WHEN age = b.base + 3 AND c < 0 THEN c END), 0) / 100.0 AS outflow_3
  , coalesce(sum(CASE WHEN age = b.base + 2 AND c < 0 THEN c END), 0) / 100.0 AS outflow_4
  , coalesce(sum(CASE WHEN age = b.base + 1 AND c < 0 THEN c END), 0) / 100.0 AS outflow_5
  , coalesce(sum(CASE WHEN age = b.base + 0 AND c < 0 THEN c END), 0) / 100.0 AS outflow_6
  , (round(any_value(balance) * 100) - coalesce(sum(CASE WHEN age <= b.base + 5 THEN c END), 0)) / 100.0 AS initial_balance
FROM aged, b GROUP BY account_id
