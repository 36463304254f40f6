-- Rolling 20- and 250-row tracking error of each fund against the equal-weighted market's daily return.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(CAST(trade_date AS VARCHAR), '[0-9]{8}')
                THEN CAST(try_strptime(CAST(trade_date AS VARCHAR), '%Y%m%d') AS DATE) END AS d
    FROM fund_valuations
), v AS (
    SELECT DISTINCT CAST(product_num AS VARCHAR) || '-' || strftime(d, '%Y-%m-%d') AS object_id,
           product_num, product_id, product_name, d AS trade_date, is_fund_open_day,
           assets_total_value, net_value, unit_net_value, total_unit_net_value, stock_value
    FROM parsed WHERE d IS NOT NULL AND product_num IS NOT NULL
), c AS (
    SELECT product_num, trade_date, net_value,
           CASE WHEN lag(net_value) OVER w <> 0
                THEN CAST(net_value - lag(net_value) OVER w AS DOUBLE) / CAST(lag(net_value) OVER w AS DOUBLE)
           END AS r
    FROM v WINDOW w AS (PARTITION BY product_num ORDER BY trade_date)
), pr AS (
    SELECT DISTINCT object_id, symbol,
           CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
                THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
           close_price, adj_factor, update_date
    FROM eod_prices
), latest AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk FROM pr
    ) WHERE rk = 1 AND trade_date IS NOT NULL
), sday AS (
    SELECT symbol, trade_date, CAST(close_price AS DOUBLE) * adj_factor AS adj_close FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY update_date DESC, object_id DESC) AS rk
        FROM latest
    ) WHERE rk = 1
), sret AS (
    SELECT trade_date,
           CASE WHEN lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) > 0
                THEN adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 END AS ret
    FROM sday
), mk AS (SELECT trade_date, avg(ret) AS market_ret FROM sret GROUP BY trade_date),
a AS (
    SELECT c.product_num, c.trade_date, c.r - mk.market_ret AS active,
           row_number() OVER (PARTITION BY c.product_num ORDER BY c.trade_date) AS n_rows
    FROM c LEFT JOIN mk USING (trade_date)
)
SELECT product_num, trade_date, active AS active_return,
       CASE WHEN n_rows >= 20 AND count(active) OVER w20 >= 2 THEN stddev_samp(active) OVER w20 * sqrt(250) END AS te_20,
       CASE WHEN n_rows >= 250 AND count(active) OVER w250 >= 2 THEN stddev_samp(active) OVER w250 * sqrt(250) END AS te_250
FROM a
WINDOW w20 AS (PARTITION BY product_num ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w250 AS (PARTITION BY product_num ORDER BY trade_date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
