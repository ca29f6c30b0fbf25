-- Accounts whose dated transactions span more than 180 days, and their truncated share.
WITH span AS (SELECT account_id, max(date) - min(date) AS span_days FROM bank_transactions
              WHERE date IS NOT NULL GROUP BY account_id)
SELECT count(*) AS accounts, count(*) FILTER (WHERE span_days > 180) AS long_accounts,
       CAST(CASE WHEN count(*) = 0 THEN 0
            ELSE floor(100.0 * count(*) FILTER (WHERE span_days > 180) / count(*)) END AS INTEGER)
         AS long_percent
FROM span
