-- Missing values per column of the four ledger tables; NaN counts in double columns.
SELECT table_name, column_name, row_count, null_count, null_count > 0 AS any_missing FROM (
SELECT 'bank_accounts' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count FROM bank_accounts
UNION ALL SELECT 'bank_accounts', 'balance', count(*), count(*) FILTER (WHERE balance IS NULL OR isnan(balance)) FROM bank_accounts
UNION ALL SELECT 'bank_accounts', 'update_date', count(*), count(*) FILTER (WHERE update_date IS NULL) FROM bank_accounts
UNION ALL SELECT 'bank_transactions', 'account_id', count(*), count(*) FILTER (WHERE account_id IS NULL) FROM bank_transactions
UNION ALL SELECT 'bank_transactions', 'date', count(*), count(*) FILTER (WHERE date IS NULL) FROM bank_transactions
UNION ALL SELECT 'bank_transactions', 'amount', count(*), count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM bank_transactions
UNION ALL SELECT 'predict_requests', 'request_id', count(*), count(*) FILTER (WHERE request_id IS NULL) FROM predict_requests
UNION ALL SELECT 'predict_requests', 'received_at', count(*), count(*) FILTER (WHERE received_at IS NULL) FROM predict_requests
UNION ALL SELECT 'predict_requests', 'body', count(*), count(*) FILTER (WHERE body IS NULL) FROM predict_requests
UNION ALL SELECT 'ledger_files', 'line_id', count(*), count(*) FILTER (WHERE line_id IS NULL) FROM ledger_files
UNION ALL SELECT 'ledger_files', 'file_name', count(*), count(*) FILTER (WHERE file_name IS NULL) FROM ledger_files
UNION ALL SELECT 'ledger_files', 'line_no', count(*), count(*) FILTER (WHERE line_no IS NULL) FROM ledger_files
UNION ALL SELECT 'ledger_files', 'line', count(*), count(*) FILTER (WHERE line IS NULL) FROM ledger_files
)
