-- The ledger table as first loaded: parsed instants, fund details, composite key, copies once.
WITH l0 AS (SELECT DISTINCT * FROM fund_ledger), lj AS (
    SELECT l0.*, f.product_name, f.nav, f.current_asset AS post_asset,
           CASE WHEN regexp_full_match(CAST(l0.trade_date AS VARCHAR), '[0-9]{14}')
                THEN try_strptime(CAST(l0.trade_date AS VARCHAR), '%Y%m%d%H%M%S') END AS ts
    FROM l0 LEFT JOIN fund_products f ON f.product_num = l0.product_num
), lall AS (
    SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') || '-' || CAST(product_num AS VARCHAR) || '-' || subject_id AS object_id,
           accounting_period, ts AS trade_date, product_num, subject_id, subject_name, previous_qty, post_qty,
           previous_amt, post_amt, debit_amt, credit_amt, asset_flag, product_name, nav, post_asset
    FROM lj
), led AS (SELECT * FROM lall WHERE object_id IS NOT NULL)
SELECT * FROM led
