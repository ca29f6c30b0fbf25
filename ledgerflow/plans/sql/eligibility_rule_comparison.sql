-- Training, serving and exploration history rules per account.
WITH acc AS (SELECT id AS account_id, balance, update_date FROM bank_accounts),
clean AS (
  SELECT t.account_id, t.date, a.balance, a.update_date,
         CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0
              ELSE CAST(round(t.amount * 100) AS BIGINT) END AS c
  FROM bank_transactions t JOIN acc a ON t.account_id = a.account_id
  WHERE t.date IS NOT NULL AND t.date <= a.update_date),
h AS (SELECT account_id, CAST(update_date - min(date) AS INTEGER) AS history_days,
             CAST(max(date) - min(date) AS INTEGER) AS span_days
      FROM clean GROUP BY account_id, update_date)
SELECT account_id, history_days, span_days, history_days > 180 AS train_rule,
       history_days > 183 AS serve_rule, span_days > 180 AS explore_rule
FROM h
