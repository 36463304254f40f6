-- Ledger key values that are NULL in a part or held by more than one row.
SELECT trade_date, product_num, subject_id, count(*) AS n,
       CASE WHEN trade_date IS NULL OR product_num IS NULL OR subject_id IS NULL THEN 'null' ELSE 'duplicate' END AS reason
FROM fund_ledger GROUP BY trade_date, product_num, subject_id
HAVING trade_date IS NULL OR product_num IS NULL OR subject_id IS NULL OR count(*) > 1
