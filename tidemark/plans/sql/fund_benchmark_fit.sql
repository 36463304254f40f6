-- Beta, annualised alpha and correlation of every fund with every broad index.
WITH v AS (
    SELECT DISTINCT * REPLACE (CASE WHEN regexp_full_match(CAST(trade_date AS VARCHAR), '[0-9]{8}') THEN CAST(try_strptime(CAST(trade_date AS VARCHAR), '%Y%m%d') AS DATE) END AS trade_date) FROM fund_valuations WHERE product_num IS NOT NULL
), s AS (
    SELECT product_num, lag(trade_date) OVER w AS a, trade_date AS b,
           CASE WHEN lag(net_value) OVER w <> 0
                THEN CAST(net_value - lag(net_value) OVER w AS DOUBLE) / CAST(lag(net_value) OVER w AS DOUBLE) END AS y
    FROM v WHERE trade_date IS NOT NULL WINDOW w AS (PARTITION BY product_num ORDER BY trade_date)
), x AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT * REPLACE (CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date), row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk
        FROM index_prices WHERE family = 'broad'
    ) WHERE rk = 1
), c AS (
    SELECT symbol, trade_date, CAST(close_price AS DOUBLE) AS close FROM x WHERE trade_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY update_date DESC, object_id DESC) = 1
), j AS (
    SELECT product_num, c1.symbol AS index_symbol, c2.close / c1.close - 1 AS x, y
    FROM s JOIN c c1 ON c1.trade_date = s.a JOIN c c2 ON c2.trade_date = s.b AND c2.symbol = c1.symbol
    WHERE y IS NOT NULL AND c1.close <> 0 AND c2.close IS NOT NULL
), g AS (
    SELECT product_num, index_symbol, count(*) AS n, min(x) < max(x) AND count(*) >= 20 AS ok, min(y) < max(y) AS moves,
           covar_samp(x, y) / nullif(var_samp(x), 0) AS beta, avg(x) AS mx, avg(y) AS my,
           covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS r
    FROM j GROUP BY ALL
)
SELECT product_num, index_symbol, n, CASE WHEN ok THEN beta END AS beta,
       CASE WHEN ok THEN (my - beta * mx) * 250 END AS alpha, CASE WHEN ok AND moves THEN r END AS correlation
FROM g
