-- Per fund and day: summed holdings value against the valuation's reported stock value.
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
), p AS (SELECT * FROM p0 WHERE object_id IS NOT NULL), vparsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(CAST(trade_date AS VARCHAR), '[0-9]{8}')
                THEN CAST(try_strptime(CAST(trade_date AS VARCHAR), '%Y%m%d') AS DATE) END AS d
    FROM fund_valuations
), v AS (
    SELECT DISTINCT product_num, d AS trade_date, stock_value FROM vparsed WHERE d IS NOT NULL AND product_num IS NOT NULL
), h AS (
    SELECT product_num, CAST(trade_date AS DATE) AS trade_date, CAST(sum(stock_value) AS DECIMAL(38,4)) AS holdings_value
    FROM p GROUP BY 1, 2
)
SELECT coalesce(h.product_num, v.product_num) AS product_num, coalesce(h.trade_date, v.trade_date) AS trade_date,
       h.holdings_value, v.stock_value AS reported_stock_value,
       CAST(h.holdings_value - v.stock_value AS DECIMAL(38,4)) AS gap
FROM h FULL OUTER JOIN v ON h.product_num = v.product_num AND h.trade_date = v.trade_date
