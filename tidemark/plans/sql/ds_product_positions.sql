-- The holdings table as first loaded: parsed instants, cleaned flags, seven-part key, copies once.
WITH pp AS (
    SELECT *,
           CASE WHEN regexp_full_match(CAST(trade_date AS VARCHAR), '[0-9]{14}')
                THEN try_strptime(CAST(trade_date AS VARCHAR), '%Y%m%d%H%M%S') END AS ts
    FROM fund_positions
), p0 AS (
    SELECT DISTINCT
           strftime(ts, '%Y-%m-%d %H:%M:%S') || '-' || CAST(product_num AS VARCHAR) || '-' || product_account_type
               || '-' || exch_id || '-' || stock_id || '-' || bs_flag || '-' || hedge_flag AS object_id,
           ts AS trade_date, product_num, product_name, product_account_type, exch_id, stock_id, stock_name,
           stock_type, bs_flag, hedge_flag,
           CASE WHEN suspended_flag IS NULL THEN NULL
                WHEN suspended_flag IN ('F', 'N', 'T', 'Y', '0') THEN suspended_flag ELSE '0' END AS suspended_flag,
           previous_qty, post_qty, cost_price, close_price, stock_value, today_pnl, float_pnl
    FROM pp
), p AS (SELECT * FROM p0 WHERE object_id IS NOT NULL)
SELECT * FROM p
