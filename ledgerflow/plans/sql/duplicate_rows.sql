-- Each transaction occurring more than once, with its extra copies.
SELECT account_id, date, amount, count(*) - 1 AS extra_copies
FROM bank_transactions GROUP BY account_id, date, amount HAVING count(*) > 1
