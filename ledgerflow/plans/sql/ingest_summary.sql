-- Parsed and rejected CSV lines per file and first failing reason (null: accepted).
WITH l AS (
  SELECT line_id, file_name, starts_with(file_name, 'accounts_') AS is_accounts,
         regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END,
                        '\r$', '') AS text
  FROM ledger_files),
kept AS (
  SELECT *, regexp_extract_all(text, '(?:^|,)( *"[^"]*" *|[^,]*)', 1) AS f FROM l
  WHERE trim(text) <> ''
    AND trim(text) <> CASE WHEN is_accounts THEN 'id,balance,update_date' ELSE 'account_id,date,amount' END),
v AS (
  SELECT *, regexp_replace(trim(f[1]), '^"(.*)"$', '\1') AS f0,
         regexp_replace(trim(f[2]), '^"(.*)"$', '\1') AS f1,
         regexp_replace(trim(f[3]), '^"(.*)"$', '\1') AS f2
  FROM kept),
t AS (SELECT *, CASE WHEN is_accounts THEN f2 ELSE f1 END AS date_text,
             CASE WHEN is_accounts THEN f1 ELSE f2 END AS number_text FROM v)
SELECT file_name,
       CASE WHEN len(f) <> 3 THEN 'field_count'
            WHEN NOT regexp_full_match(f0, '[+-]?[0-9]+') OR TRY_CAST(f0 AS BIGINT) IS NULL THEN 'bad_id'
            WHEN NOT regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 OR TRY_CAST(date_text AS DATE) IS NULL THEN 'bad_date'
            WHEN number_text <> '' AND NOT regexp_full_match(number_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN 'bad_number' END AS reject_reason,
       count(*) AS lines
FROM t GROUP BY 1, 2
