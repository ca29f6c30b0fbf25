-- The 30-day periods of each update date in use, back to the oldest clean age of the table.
WITH acc AS (SELECT id AS account_id, balance, update_date FROM bank_accounts),
clean AS (
  SELECT t.account_id, t.date, a.balance, a.update_date,
         CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0
              ELSE CAST(round(t.amount * 100) AS BIGINT) END AS c
  FROM bank_transactions t JOIN acc a ON t.account_id = a.account_id
  WHERE t.date IS NOT NULL AND t.date <= a.update_date),
m AS (SELECT max(CAST(floor((update_date - date) / 30.0) AS INTEGER)) AS max_age FROM clean),
u AS (SELECT DISTINCT update_date FROM clean)
SELECT u.update_date, CAST(g.age AS INTEGER) AS age,
       CAST(u.update_date - CAST(30 * g.age + 29 AS INTEGER) AS DATE) AS period_start,
       CAST(u.update_date - CAST(30 * g.age AS INTEGER) AS DATE) AS period_end
FROM u, m, LATERAL (SELECT unnest(range(0, m.max_age + 1)) AS age) g
