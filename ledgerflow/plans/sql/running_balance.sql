-- Opening and closing balance of every period, rolled back from the closing balance.
WITH acc AS (SELECT id AS account_id, balance, update_date FROM bank_accounts),
clean AS (
  SELECT t.account_id, t.date, a.balance, a.update_date,
         CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0
              ELSE CAST(round(t.amount * 100) AS BIGINT) END AS c
  FROM bank_transactions t JOIN acc a ON t.account_id = a.account_id
  WHERE t.date IS NOT NULL AND t.date <= a.update_date),
aged AS (SELECT *, CAST(floor((update_date - date) / 30.0) AS INTEGER) AS age FROM clean),
p AS (SELECT account_id, age, sum(c) AS net FROM aged GROUP BY account_id, age),
grid AS (SELECT a.account_id, a.update_date, a.balance, CAST(g.age AS INTEGER) AS age
         FROM (SELECT DISTINCT account_id, update_date, balance FROM clean) a,
              LATERAL (SELECT unnest(range(0, (SELECT max(age) FROM aged) + 1)) AS age) g),
f AS (SELECT g.*, coalesce(p.net, 0) AS net FROM grid g LEFT JOIN p USING (account_id, age)),
r AS (SELECT *, round(balance * 100) - sum(net) OVER (PARTITION BY account_id ORDER BY age
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS opening FROM f)
SELECT account_id, age, CAST(update_date - 30 * age AS DATE) AS period_end,
       CAST(net / 100.0 AS DECIMAL(18,2)) AS net,
       CAST(opening / 100.0 AS DECIMAL(18,2)) AS opening_balance,
       CAST((opening + net) / 100.0 AS DECIMAL(18,2)) AS closing_balance
FROM r
