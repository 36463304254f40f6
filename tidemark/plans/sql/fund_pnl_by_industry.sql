-- Each fund's daily equity profit and loss by top-level industry held that day.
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
), p AS (SELECT * FROM p0 WHERE object_id IS NOT NULL), asg AS (
    SELECT DISTINCT object_id, symbol, industry_code, remove_date,
           CASE WHEN regexp_full_match(entry_date, '[0-9]{8}')
                THEN CAST(try_strptime(entry_date, '%Y%m%d') AS DATE) END AS entry,
           CASE WHEN regexp_full_match(remove_date, '[0-9]{8}')
                THEN CAST(try_strptime(remove_date, '%Y%m%d') AS DATE) END AS removed
    FROM industry_assignments
), e AS (
    SELECT product_num, CAST(trade_date AS DATE) AS day, stock_id || '.' || exch_id AS symbol, today_pnl
    FROM p WHERE stock_type = 'E'
), sd AS (SELECT DISTINCT symbol, day FROM e), ind AS (
    SELECT symbol, day, industry_code FROM (
        SELECT sd.symbol, sd.day, a.industry_code,
               row_number() OVER (PARTITION BY sd.symbol, sd.day ORDER BY a.entry DESC, a.object_id DESC) AS rk
        FROM sd JOIN asg a ON a.symbol = sd.symbol
        WHERE a.entry IS NOT NULL AND a.entry <= sd.day AND (a.remove_date IS NULL OR a.removed > sd.day)
    ) WHERE rk = 1
), g AS (
    SELECT e.product_num, e.day AS trade_date, substr(i.industry_code, 1, 2) AS level1_code,
           CAST(sum(e.today_pnl) AS DECIMAL(38,4)) AS pnl
    FROM e LEFT JOIN ind i ON i.symbol = e.symbol AND i.day = e.day
    GROUP BY 1, 2, 3
)
SELECT product_num, trade_date, level1_code, pnl,
       CASE WHEN sum(pnl) OVER (PARTITION BY product_num, trade_date) <> 0
            THEN CAST(pnl AS DOUBLE) / CAST(sum(pnl) OVER (PARTITION BY product_num, trade_date) AS DOUBLE)
       END AS share
FROM g
