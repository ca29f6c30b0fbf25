-- First and last dated transaction per account seen in the transactions, all rows counted.
SELECT account_id, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) AS INTEGER) AS span_days, count(*) AS n_rows
FROM bank_transactions GROUP BY account_id HAVING count(date) > 0
