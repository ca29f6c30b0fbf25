-- The exploration's quality summary, one metric per row.
WITH acc AS (SELECT id AS account_id, balance, update_date FROM bank_accounts),
tx_accounts AS (SELECT DISTINCT account_id FROM bank_transactions),
span AS (SELECT account_id, max(date) - min(date) AS span_days FROM bank_transactions
         WHERE date IS NOT NULL GROUP BY account_id),
clean AS (SELECT t.account_id, min(t.date) AS first_date, any_value(a.update_date) AS u
          FROM bank_transactions t JOIN acc a ON t.account_id = a.account_id
          WHERE t.date IS NOT NULL AND t.date <= a.update_date GROUP BY t.account_id),
n AS (SELECT (SELECT count(*) FROM bank_accounts) AS account_rows,
             (SELECT count(*) FROM bank_transactions) AS transaction_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_transactions)) AS distinct_rows,
             (SELECT count(*) FROM tx_accounts) AS transaction_accounts,
             (SELECT count(*) FROM span WHERE span_days > 180) AS long_accounts,
             (SELECT count(*) FROM tx_accounts WHERE account_id IN (SELECT id FROM bank_accounts)) AS covered,
             (SELECT count(*) FROM clean WHERE u - first_date > 180) AS eligible,
             (SELECT (max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) + max(CASE WHEN balance IS NULL OR isnan(balance) THEN 1 ELSE 0 END)
                      + max(CASE WHEN update_date IS NULL THEN 1 ELSE 0 END)) FROM bank_accounts) AS acc_missing,
             (SELECT (max(CASE WHEN account_id IS NULL THEN 1 ELSE 0 END) + max(CASE WHEN date IS NULL THEN 1 ELSE 0 END)
                      + max(CASE WHEN amount IS NULL OR isnan(amount) THEN 1 ELSE 0 END)) FROM bank_transactions) AS tx_missing)
SELECT metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'account_rows' AS metric, account_rows AS value FROM n
  UNION ALL SELECT 'transaction_rows', transaction_rows FROM n
  UNION ALL SELECT 'account_columns_missing', acc_missing FROM n
  UNION ALL SELECT 'transaction_columns_missing', tx_missing FROM n
  UNION ALL SELECT 'duplicate_transactions', transaction_rows - distinct_rows FROM n
  UNION ALL SELECT 'duplicate_percent', CASE WHEN transaction_rows = 0 THEN 0
                   ELSE floor(100.0 * (transaction_rows - distinct_rows) / transaction_rows) END FROM n
  UNION ALL SELECT 'transaction_accounts', transaction_accounts FROM n
  UNION ALL SELECT 'long_history_accounts', long_accounts FROM n
  UNION ALL SELECT 'long_history_percent', CASE WHEN transaction_accounts = 0 THEN 0
                   ELSE floor(100.0 * long_accounts / transaction_accounts) END FROM n
  UNION ALL SELECT 'covered_accounts', covered FROM n
  UNION ALL SELECT 'eligible_accounts', eligible FROM n)
