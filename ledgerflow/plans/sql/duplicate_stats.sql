-- Whole-row copies per table; nulls and NaN equal themselves.
WITH a AS (SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_accounts)) AS distinct_rows
           FROM bank_accounts),
t AS (SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_transactions)) AS distinct_rows
      FROM bank_transactions),
both_ AS (SELECT 'bank_accounts' AS table_name, * FROM a UNION ALL SELECT 'bank_transactions', * FROM t)
SELECT table_name, n_rows, distinct_rows, n_rows - distinct_rows AS duplicates,
       n_rows - distinct_rows > 0 AS has_duplicates,
       CAST(CASE WHEN n_rows = 0 THEN 0 ELSE floor(100.0 * (n_rows - distinct_rows) / n_rows) END AS INTEGER)
         AS duplicate_percent
FROM both_
