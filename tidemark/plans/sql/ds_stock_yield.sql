-- Daily period returns, return variances and market-model alpha and beta of every stock.
WITH pr AS (
    SELECT DISTINCT object_id, symbol,
           CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
                THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
           close_price, adj_factor, update_date
    FROM eod_prices
), latest AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk FROM pr
    ) WHERE rk = 1 AND trade_date IS NOT NULL
), day AS (
    SELECT symbol, trade_date, CAST(close_price AS DOUBLE) * adj_factor AS adj_close,
           max(update_date) OVER (PARTITION BY symbol, trade_date) AS update_date FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY update_date DESC, object_id DESC) AS rk
        FROM latest
    ) WHERE rk = 1
), r AS (
    SELECT *,
           CASE WHEN lag(adj_close, 1) OVER w > 0 THEN adj_close / lag(adj_close, 1) OVER w - 1 END AS ret_1d,
           CASE WHEN lag(adj_close, 5) OVER w > 0 THEN adj_close / lag(adj_close, 5) OVER w - 1 END AS ret_5d,
           CASE WHEN lag(adj_close, 20) OVER w > 0 THEN adj_close / lag(adj_close, 20) OVER w - 1 END AS ret_20d,
           CASE WHEN lag(adj_close, 60) OVER w > 0 THEN adj_close / lag(adj_close, 60) OVER w - 1 END AS ret_60d,
           CASE WHEN lag(adj_close, 120) OVER w > 0 THEN adj_close / lag(adj_close, 120) OVER w - 1 END AS ret_120d,
           CASE WHEN lag(adj_close, 250) OVER w > 0 THEN adj_close / lag(adj_close, 250) OVER w - 1 END AS ret_250d,
           row_number() OVER w AS n_rows
    FROM day WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), mk AS (SELECT trade_date, avg(ret_1d) AS market_ret FROM r GROUP BY trade_date),
x AS (
    SELECT r.*, mk.market_ret,
           CASE WHEN r.ret_1d IS NOT NULL AND mk.market_ret IS NOT NULL THEN r.ret_1d END AS pr,
           CASE WHEN r.ret_1d IS NOT NULL AND mk.market_ret IS NOT NULL THEN mk.market_ret END AS pm
    FROM r LEFT JOIN mk USING (trade_date)
), f AS (
    SELECT *,
           CASE WHEN n_rows >= 20 AND count(ret_1d) OVER w20 >= 2 THEN var_samp(ret_1d) OVER w20 END AS var_20d,
           CASE WHEN n_rows >= 60 AND count(ret_1d) OVER w60 >= 2 THEN var_samp(ret_1d) OVER w60 END AS var_60d,
           CASE WHEN n_rows >= 250 AND count(ret_1d) OVER w250 >= 2 THEN var_samp(ret_1d) OVER w250 END AS var_250d,
           count(pr) OVER w60 AS n60, covar_samp(pr, pm) OVER w60 AS cov60, var_samp(pm) OVER w60 AS vm60,
           avg(pr) OVER w60 AS ar60, avg(pm) OVER w60 AS am60,
           count(pr) OVER w250 AS n250, covar_samp(pr, pm) OVER w250 AS cov250, var_samp(pm) OVER w250 AS vm250,
           avg(pr) OVER w250 AS ar250, avg(pm) OVER w250 AS am250
    FROM x
    WINDOW w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w60 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
           w250 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
)
SELECT symbol || '-' || strftime(trade_date, '%Y%m%d') AS object_id, symbol, trade_date, adj_close,
       ret_1d, ret_5d, ret_20d, ret_60d, ret_120d, ret_250d, var_20d, var_60d, var_250d,
       CASE WHEN n_rows >= 60 AND n60 >= 2 AND vm60 > 0 THEN cov60 / vm60 END AS beta_60d,
       CASE WHEN n_rows >= 250 AND n250 >= 2 AND vm250 > 0 THEN cov250 / vm250 END AS beta_250d,
       CASE WHEN n_rows >= 60 AND n60 >= 2 AND vm60 > 0 THEN ar60 - cov60 / vm60 * am60 END AS alpha_60d,
       CASE WHEN n_rows >= 250 AND n250 >= 2 AND vm250 > 0 THEN ar250 - cov250 / vm250 * am250 END AS alpha_250d,
       market_ret, update_date
FROM f
