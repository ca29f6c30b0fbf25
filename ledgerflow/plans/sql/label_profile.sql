-- Label distribution per split: count, share of zero labels, mean, smallest and largest.
WITH s AS (
SELECT * FROM (WITH acc AS (SELECT id AS account_id, balance, update_date FROM bank_accounts),
clean AS (
  SELECT t.account_id, t.date, a.balance, a.update_date,
         CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0
              ELSE CAST(round(t.amount * 100) AS BIGINT) END AS c
  FROM bank_transactions t JOIN acc a ON t.account_id = a.account_id
  WHERE t.date IS NOT NULL AND t.date <= a.update_date),
aged AS (SELECT *, CAST(floor((update_date - date) / 30.0) AS INTEGER) AS age FROM clean),
bounds AS (SELECT 0 AS lo, (SELECT max(age) FROM aged) AS hi),
p AS (SELECT account_id, age, sum(CASE WHEN c > 0 THEN c ELSE 0 END) AS i,
             sum(CASE WHEN c < 0 THEN c ELSE 0 END) AS o
      FROM aged GROUP BY account_id, age),
elig AS (SELECT account_id, any_value(balance) AS balance FROM clean GROUP BY account_id, update_date
         HAVING update_date - min(date) > 180),
grid AS (SELECT e.account_id, e.balance, CAST(g.age AS INTEGER) AS age
         FROM elig e, bounds, LATERAL (SELECT unnest(range(bounds.lo, bounds.hi + 1)) AS age) g),
f AS (SELECT g.*, coalesce(p.i, 0) AS i, coalesce(p.o, 0) AS o
      FROM grid g LEFT JOIN p USING (account_id, age)),
w AS (SELECT account_id, age AS label_age, balance,
  lead(i, 6) OVER win AS i1, lead(o, 6) OVER win AS o1,
  lead(i, 5) OVER win AS i2, lead(o, 5) OVER win AS o2,
  lead(i, 4) OVER win AS i3, lead(o, 4) OVER win AS o3,
  lead(i, 3) OVER win AS i4, lead(o, 3) OVER win AS o4,
  lead(i, 2) OVER win AS i5, lead(o, 2) OVER win AS o5,
  lead(i, 1) OVER win AS i6, lead(o, 1) OVER win AS o6,
  lead(age, 6) OVER win AS oldest, o AS label,
  sum(i + o) OVER (win ROWS BETWEEN UNBOUNDED PRECEDING AND 6 FOLLOWING) AS upto,
  max(CASE WHEN i <> 0 OR o <> 0 THEN 1 ELSE 0 END) OVER (win ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS moving
  FROM f WINDOW win AS (PARTITION BY account_id ORDER BY age))
SELECT account_id, label_age,
  CASE WHEN label_age - (SELECT lo FROM bounds) < 2 THEN 'test' WHEN label_age - (SELECT lo FROM bounds) < 4 THEN 'val' ELSE 'train' END AS split,
  i1 / 100.0 AS inflow_1,
  i2 / 100.0 AS inflow_2,
  i3 / 100.0 AS inflow_3,
  i4 / 100.0 AS inflow_4,
  i5 / 100.0 AS inflow_5,
  i6 / 100.0 AS inflow_6,
  o1 / 100.0 AS outflow_1,
  o2 / 100.0 AS outflow_2,
  o3 / 100.0 AS outflow_3,
  o4 / 100.0 AS outflow_4,
  o5 / 100.0 AS outflow_5,
  o6 / 100.0 AS outflow_6,
  (round(balance * 100) - upto) / 100.0 AS initial_balance, label / 100.0 AS true_outgoing
FROM w WHERE oldest IS NOT NULL AND moving = 1
))
SELECT split, count(*) AS n, count(*) FILTER (WHERE true_outgoing = 0) / count(*) AS zero_share,
       avg(true_outgoing) AS mean_label, min(true_outgoing) AS min_label, max(true_outgoing) AS max_label
FROM s GROUP BY split
