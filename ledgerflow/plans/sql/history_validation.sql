-- Serving history rules for every account; the first failing rule is the reason.
WITH per AS (SELECT account_id, count(*) AS n, min(date) AS first_date, max(date) AS last_date
             FROM bank_transactions WHERE date IS NOT NULL GROUP BY account_id),
r AS (SELECT a.id AS account_id, coalesce(p.n, 0) AS n_transactions,
             CASE WHEN coalesce(p.n, 0) = 0 THEN 'no_transactions'
                  WHEN p.last_date > a.update_date THEN 'future_transaction'
                  WHEN a.update_date - p.first_date <= 183 THEN 'short_history' END AS reason
      FROM bank_accounts a LEFT JOIN per p ON p.account_id = a.id)
SELECT account_id, n_transactions, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       reason
FROM r
