-- Spells of days below zero, from one row for each day of every account.
WITH clean AS (
    SELECT a.id AS account_id, t.date,
           SUM(CAST(ROUND(CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0 ELSE t.amount END * 100) AS BIGINT)) AS c
    FROM bank_transactions t JOIN bank_accounts a ON t.account_id = a.id
    WHERE t.date <= a.update_date
    GROUP BY ALL
), first_days AS (
    SELECT account_id, MIN(date) AS first_date FROM clean GROUP BY 1
), days AS (
    SELECT a.id AS account_id, a.update_date, CAST(ROUND(a.balance * 100) AS BIGINT) AS closing,
           CAST(UNNEST(generate_series(COALESCE(f.first_date, a.update_date), a.update_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM bank_accounts a LEFT JOIN first_days f ON a.id = f.account_id
    WHERE a.balance IS NOT NULL AND NOT isnan(a.balance)
), balances AS (
    SELECT d.account_id, d.update_date, d.day, d.closing - COALESCE(SUM(c.c) OVER (
               PARTITION BY d.account_id ORDER BY d.day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS cents
    FROM days d LEFT JOIN clean c ON c.account_id = d.account_id AND c.date = d.day
), overdrawn AS (
    SELECT *, date_diff('day', DATE '2000-01-01', day)
              - ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY day) AS spell
    FROM balances WHERE cents < 0
)
SELECT account_id, MIN(day) AS start_date, MAX(day) AS end_date, CAST(COUNT(*) AS INTEGER) AS n_days,
       CAST(MIN(cents) / 100.0 AS DECIMAL(18, 2)) AS lowest_balance, MAX(day) = MAX(update_date) AS ongoing
FROM overdrawn GROUP BY account_id, spell
