-- Every transaction row of an eligible account, copies kept.
WITH acc AS (SELECT id AS account_id, balance, update_date FROM bank_accounts),
clean AS (
  SELECT t.account_id, t.date, a.balance, a.update_date,
         CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0
              ELSE CAST(round(t.amount * 100) AS BIGINT) END AS c
  FROM bank_transactions t JOIN acc a ON t.account_id = a.account_id
  WHERE t.date IS NOT NULL AND t.date <= a.update_date),
eligible AS (SELECT account_id FROM clean GROUP BY account_id, update_date
             HAVING update_date - min(date) > 180)
SELECT t.account_id, t.date, t.amount FROM bank_transactions t
WHERE t.account_id IN (SELECT account_id FROM eligible)
