-- Zero-filled 30-day flows per account on the shared age grid 0..M.
WITH acc AS (SELECT id AS account_id, balance, update_date FROM bank_accounts),
clean AS (
  SELECT t.account_id, t.date, a.balance, a.update_date,
         CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0
              ELSE CAST(round(t.amount * 100) AS BIGINT) END AS c
  FROM bank_transactions t JOIN acc a ON t.account_id = a.account_id
  WHERE t.date IS NOT NULL AND t.date <= a.update_date),
aged AS (SELECT *, CAST(floor((update_date - date) / 30.0) AS INTEGER) AS age FROM clean),
p AS (SELECT account_id, age, sum(CASE WHEN c > 0 THEN c ELSE 0 END) AS i,
             sum(CASE WHEN c < 0 THEN c ELSE 0 END) AS o, count(*) AS n
      FROM aged GROUP BY account_id, age),
grid AS (SELECT a.account_id, a.update_date, CAST(g.age AS INTEGER) AS age
         FROM (SELECT DISTINCT account_id, update_date FROM clean) a,
              LATERAL (SELECT unnest(range(0, (SELECT max(age) FROM aged) + 1)) AS age) g)
SELECT g.account_id, g.age, CAST(g.update_date - 30 * g.age AS DATE) AS period_end,
       CAST(coalesce(p.i, 0) / 100.0 AS DECIMAL(18,2)) AS inflow,
       CAST(coalesce(p.o, 0) / 100.0 AS DECIMAL(18,2)) AS outflow,
       coalesce(p.n, 0) AS n_transactions
FROM grid g LEFT JOIN p ON p.account_id = g.account_id AND p.age = g.age
