-- Inflow and outflow of the twelve newest periods per account, one column per age.
WITH acc AS (SELECT id AS account_id, balance, update_date FROM bank_accounts),
clean AS (
  SELECT t.account_id, t.date, a.balance, a.update_date,
         CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 0
              ELSE CAST(round(t.amount * 100) AS BIGINT) END AS c
  FROM bank_transactions t JOIN acc a ON t.account_id = a.account_id
  WHERE t.date IS NOT NULL AND t.date <= a.update_date),
aged AS (SELECT *, CAST(floor((update_date - date) / 30.0) AS INTEGER) AS age FROM clean)
SELECT account_id
  , CAST(coalesce(sum(CASE WHEN age = 0 AND c > 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS inflow_age_0
  , CAST(coalesce(sum(CASE WHEN age = 1 AND c > 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS inflow_age_1
  , CAST(coalesce(sum(CASE WHEN age = 2 AND c > 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS inflow_age_2
  , CAST(coalesce(sum(CASE WHEN age = 3 AND c > 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS inflow_age_3
  , CAST(coalesce(sum(CASE WHEN age = 4 AND c > 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS inflow_age_4
  , CAST(coalesce(sum(CASE WHEN age = 5 AND c > 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS inflow_age_5
  , CAST(coalesce(sum(CASE WHEN age = 6 AND c > 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS inflow_age_6
  , CAST(coalesce(sum(CASE WHEN age = 7 AND c > 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS inflow_age_7
  , CAST(coalesce(sum(CASE WHEN age = 8 AND c > 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS inflow_age_8
  , CAST(coalesce(sum(CASE WHEN age = 9 AND c > 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS inflow_age_9
  , CAST(coalesce(sum(CASE WHEN age = 10 AND c > 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS inflow_age_10
  , CAST(coalesce(sum(CASE WHEN age = 11 AND c > 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS inflow_age_11
  , CAST(coalesce(sum(CASE WHEN age = 0 AND c < 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS outflow_age_0
  , CAST(coalesce(sum(CASE WHEN age = 1 AND c < 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS outflow_age_1
  , CAST(coalesce(sum(CASE WHEN age = 2 AND c < 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS outflow_age_2
  , CAST(coalesce(sum(CASE WHEN age = 3 AND c < 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS outflow_age_3
  , CAST(coalesce(sum(CASE WHEN age = 4 AND c < 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS outflow_age_4
  , CAST(coalesce(sum(CASE WHEN age = 5 AND c < 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS outflow_age_5
  , CAST(coalesce(sum(CASE WHEN age = 6 AND c < 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS outflow_age_6
  , CAST(coalesce(sum(CASE WHEN age = 7 AND c < 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS outflow_age_7
  , CAST(coalesce(sum(CASE WHEN age = 8 AND c < 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS outflow_age_8
  , CAST(coalesce(sum(CASE WHEN age = 9 AND c < 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS outflow_age_9
  , CAST(coalesce(sum(CASE WHEN age = 10 AND c < 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS outflow_age_10
  , CAST(coalesce(sum(CASE WHEN age = 11 AND c < 0 THEN c END), 0) / 100.0 AS DECIMAL(18,2)) AS outflow_age_11
FROM aged GROUP BY account_id
