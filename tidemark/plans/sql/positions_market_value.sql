-- Equity holdings revalued at the market close of their security and day.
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
), p AS (SELECT * FROM p0 WHERE object_id IS NOT NULL), pr AS (
    SELECT DISTINCT object_id, symbol,
           CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
                THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
           currency, pre_close, open_price, high_price, low_price, close_price, pct_change, volume, amount,
           adj_factor, trade_status, update_date
    FROM eod_prices
), prices AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk FROM pr
    ) WHERE rk = 1
), closes AS (
    SELECT symbol, trade_date AS day, close_price AS market_close FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY update_date DESC, object_id DESC) AS rk
        FROM prices WHERE trade_date IS NOT NULL
    ) WHERE rk = 1
), e AS (
    SELECT object_id, stock_id || '.' || exch_id AS symbol, CAST(trade_date AS DATE) AS day, post_qty, stock_value
    FROM p WHERE stock_type = 'E'
)
SELECT e.object_id, e.symbol, e.day, e.post_qty, e.stock_value, c.market_close,
       CAST(round(e.post_qty * c.market_close, 4) AS DECIMAL(38,4)) AS market_value,
       CAST(round(e.post_qty * c.market_close, 4) - e.stock_value AS DECIMAL(38,4)) AS value_gap
FROM e LEFT JOIN closes c ON c.symbol = e.symbol AND c.day = e.day
